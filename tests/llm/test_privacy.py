"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import random
import re

from hourwatt.llm.privacy import sanitise
from tests.llm.support import (
    create_documents_df,
    generate_edge_case_corpus,
    generate_text,
)

CARD_NUMBER = "4111 1111-1111 1111"


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def brute_force_entity_spans(text):
    """Find entity spans using unoptimised versions of the regex patterns."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return sorted(
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    )


def test_entities_match_brute_force(spark, any_scale):
    rng = random.Random(7)
    fragments = [
        "a.b@c.example",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1.2.3.4",
        "0255.",
        "256",
        CARD_NUMBER,
        "+1 (555) 555-0100",
        "é😀",
    ]
    rows = [
        (1000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for i in range(400)
    ]
    rows += [
        *rows[:9],
        (None, CARD_NUMBER),
        (None, "x 1.1.1.1"),
        (1000, f"other {CARD_NUMBER}"),
        *generate_edge_case_corpus(),
    ]
    actual = sanitise(create_documents_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = brute_force_entity_spans(row.text)
        assert [
            span[:3]
            for span in row.spans
            if span.kind not in ("generalised", "removed")
        ] == expected
        assert (row.sanitised_text == row.text) == (not expected)
        masked_positions = {
            position for span in row.spans for position in range(span.start, span.end)
        }
        unmasked_text = "".join(
            char
            for position, char in enumerate(row.text or "")
            if position not in masked_positions
        )
        assert re.sub(r"\[[A-Z]+]", "", row.sanitised_text or "") == unmasked_text


def test_terms_are_generalised_or_removed_by_disclosure_risk(spark):
    # The email address occurs in 3 of 1,000 documents. "Quillon" occurs only in those, so its disclosure risk is 1.
    # "Marrowgate" occurs in 6, giving 1 - ln 2 / ln(1000 / 3) = 0.88. "Ask" occurs in nearly all documents.
    # "Solo" co-occurs with its entity in only one distinct text.
    padding = " and so on" * 5
    texts = [
        f"Ask Quillon of Marrowgate at q@mail.example{padding} {n} quillon"
        for n in "abc"
    ]
    texts += (
        ["Marrowgate is a town"] * 3
        + ["Solo at 10.0.0.1"] * 2
        + ["Ask of, at, and so on"] * 992
    )
    actual = {
        row.text: row.sanitised_text
        for row in sanitise(create_documents_df(spark, enumerate(texts))).collect()
    }
    assert actual[texts[0]] == f"Ask  of [NAME] at [EMAIL]{padding} a "
    assert actual["Solo at 10.0.0.1"] == "[NAME] at [IP]"
    assert actual["Marrowgate is a town"] == "Marrowgate is a town"


def test_terms_are_counted_and_masked_at_any_distance(spark, any_scale):
    # "Quillon" is never near its email address, and "Vexley" is near its own in one of four texts.
    # Each distant "oddity" term occurs in only one text.
    padding = " and so on" * 5
    expected_by_text = {
        f"Quillon oddity{n}{padding} q@mail.example": f" oddity{n}{padding} [EMAIL]"
        for n in "ab"
    }
    expected_by_text |= {
        f"Vexley{padding * n} v@mail.example": f"{padding * n} [EMAIL]"
        for n in range(4)
    }
    actual = sanitise(
        create_documents_df(spark, enumerate([*expected_by_text, *[padding] * 994]))
    ).collect()
    assert {row.text: row.sanitised_text for row in actual} == expected_by_text | {
        padding: padding
    }


def test_term_near_entity_once_is_generalised_in_all_texts_with_that_entity(spark):
    padding = " and so on" * 5
    expected_by_text = {
        f"Vexley{padding * n} v@mail.example": f"[NAME]{padding * n} [EMAIL]"
        for n in range(4)
    }
    actual = sanitise(
        create_documents_df(spark, enumerate([*expected_by_text, *[padding] * 996])),
        min_texts=5,
    ).collect()
    assert {row.text: row.sanitised_text for row in actual} == expected_by_text | {
        padding: padding
    }


def test_protected_phrases_are_treated_as_pii(spark):
    texts = [
        "Zorbitol for Green Pox (B).",
        "green pox (b)? Take zorbitol",
        "evergreen pox (b)",
        *["Take one for"] * 30,
    ]
    actual = (
        sanitise(
            create_documents_df(spark, enumerate(texts)), protected=["green pox (b)"]
        )
        .orderBy("doc_id")
        .take(3)
    )
    assert [row.sanitised_text for row in actual] == [
        " for [PROTECTED].",
        "[PROTECTED]? Take ",
        texts[2],
    ]


def test_handles_very_long_texts_and_character_runs(spark):
    filler = generate_text(random.Random(8), 50_000)
    expected_by_text = {
        "7" * 200_000: "7" * 200_000,
        "a" * 200_000 + " @": "a" * 200_000 + " @",
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        f"{filler} {CARD_NUMBER}.": f"{filler} [CARD].",
        "é 10.0.0.1 " * 20_000: "é [IP] " * 20_000,
    }
    # Also include the filler without the card number so that its words pose no disclosure risk.
    expected_by_text |= {
        f"{filler} é {suffix}": f"{filler} é {suffix}" for suffix in "ab"
    }
    assert {
        row.text: row.sanitised_text
        for row in sanitise(
            create_documents_df(spark, enumerate(expected_by_text))
        ).collect()
    } == expected_by_text
