"""Gradient-boosted tree models, trained together for all forecast days."""
