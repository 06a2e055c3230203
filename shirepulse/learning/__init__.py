"""Models trained on one year's cleaned estimates: clustering, PCA, regression and imputation."""
