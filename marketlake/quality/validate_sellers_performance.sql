WITH
scorecard AS {{sellers_performance}},
checks(check_name, column_name, observed, high) AS (
    SELECT 'seller_id_not_null', 'seller_id', CAST(count(*) - count(seller_id) AS DOUBLE), 0 FROM scorecard
    UNION ALL SELECT 'score_max_in_range', 'avg_review_score', max(avg_review_score), 5 FROM scorecard
    UNION ALL SELECT 'score_min_in_range', 'avg_review_score', min(avg_review_score), 5 FROM scorecard
)
SELECT
    check_name, column_name, observed,
    coalesce(observed BETWEEN 0 AND high, false) AS passed,
    (SELECT count(*) FROM scorecard) AS rows_checked,
    bool_and(coalesce(observed BETWEEN 0 AND high, false)) OVER () AS all_passed
FROM checks
