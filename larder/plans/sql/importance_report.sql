-- uses: ranked_features
SELECT * FROM ranked_features WHERE importance_rank <= 5
