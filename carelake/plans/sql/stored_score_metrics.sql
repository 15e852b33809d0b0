-- uses: judged_scores
SELECT scope AS condition_type, count(*) AS n_rows,
       round(avg(10000 * closed)) / 10000 AS prevalence,
       round(10000 * (sum(closed * mid_rank) - sum(closed) * (sum(closed) + 1) / 2)
             / nullif(sum(closed) * sum(1 - closed), 0)) / 10000 AS roc_auc,
       round(avg(precision_here) FILTER (closed = 1), 4) AS average_precision,
       coalesce(round(10000 * sum(closed * flagged) / nullif(sum(flagged), 0)) / 10000, 0)
           AS precision_at_threshold,
       coalesce(round(10000 * sum(closed * flagged) / nullif(sum(closed), 0)) / 10000, 0)
           AS recall_at_threshold,
       coalesce(round(20000 * sum(closed * flagged) / nullif(sum(closed + flagged), 0)) / 10000, 0)
           AS f1_at_threshold
FROM (
    SELECT scope, closed, (score >= 0.65)::INT AS flagged,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(closed) OVER (PARTITION BY scope ORDER BY score DESC) AS precision_here
    FROM judged_scores, unnest([condition_type, NULL]) scopes(scope)
    WINDOW rising AS (PARTITION BY scope ORDER BY score)
)
GROUP BY scope
