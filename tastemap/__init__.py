"""tastemap: recommender building and ranking evaluation as Spark jobs.

The library ingests and profiles user-item ratings, makes reproducible
train/validation/test splits, fits a popularity baseline and explicit and
implicit matrix-factorisation models, produces top-k recommendations, scores
them with precision, MAP, NDCG and RMSE, tunes hyperparameters and analyses
learned item factors.  Every function maps DataFrames to DataFrames; only
model summaries and per-trial metrics reach the Spark driver.
"""

__all__ = ["session"]
