-- uses: importances
SELECT model_id, feature, n_splits, mean_gain, importance FROM importances
