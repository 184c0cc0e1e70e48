"""Statistical models for the portfolio: pricing factors, predictions, segmentation and outliers.

Reports that accept a ``model_dir`` persist their fitted model there for scoring new rows later.
If it is omitted, the model is only available until the application exits.
"""
