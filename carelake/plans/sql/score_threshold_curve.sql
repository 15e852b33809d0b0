-- uses: judged_scores
SELECT DISTINCT score AS threshold,
       (sum(closed) OVER flagged)::BIGINT AS true_positives,
       (sum(1 - closed) OVER flagged)::BIGINT AS false_positives,
       (sum(closed) OVER () - sum(closed) OVER flagged)::BIGINT AS false_negatives,
       (sum(1 - closed) OVER () - sum(1 - closed) OVER flagged)::BIGINT AS true_negatives,
       sum(closed) OVER flagged / count(*) OVER flagged AS "precision",
       coalesce(sum(closed) OVER flagged / nullif(sum(closed) OVER (), 0), 0) AS recall
FROM judged_scores
WINDOW flagged AS (ORDER BY score DESC)
