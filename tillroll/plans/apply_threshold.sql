-- Logged probabilities as 0/1 answers at 0.14.
SELECT score_id, cohort, probability, CAST(probability > 0.14 AS INTEGER) AS prediction
FROM (SELECT DISTINCT * FROM model_scores)
