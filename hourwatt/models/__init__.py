"""Forecasting models: boosted trees and the simpler baselines they are evaluated against."""
