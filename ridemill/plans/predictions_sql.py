"""DuckDB reference query for the prediction accuracy report."""

METRICS_BY_RUN = """
    WITH final AS (
        SELECT * FROM prediction_batches WHERE trip_id IS NOT NULL
        QUALIFY write_id = max(write_id) OVER (PARTITION BY run_no, trip_id)),
    compared AS (
        SELECT run_no, 'fare' AS target, booking_value AS actual, fare_pred AS guess FROM final
        UNION ALL SELECT run_no, 'duration', avg_ctat_min, duration_pred_min FROM final),
    pairs AS (
        SELECT run_no, target, CASE WHEN isfinite(actual) AND isfinite(guess) THEN actual END AS y,
            y - guess AS miss
        FROM compared)
    SELECT run_no, target, count(y) AS n_pairs, avg(abs(miss)) AS mae,
        CASE WHEN count(y) < 2 THEN NULL
             WHEN min(y) = max(y) THEN bool_and(miss = 0)::DOUBLE
             ELSE 1 - sum(miss * miss) / (count(y) * var_pop(y)) END AS r2
    FROM pairs GROUP BY run_no, target"""
