"""The non-negative factor model of brand preference and other models trained on ratings."""
