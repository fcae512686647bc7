WITH residuals AS (
    SELECT lead_days, -error AS residual, observation_timestamp < '2025-02-15' AS trains
    FROM ${temperature_errors}
), bands AS (
    SELECT lead_days, count(*) AS train_pairs,
           list_sort(list(residual))[(count(*) + 9) // 10] AS lower_offset,
           list_sort(list(residual))[(count(*) * 9 + 9) // 10] AS upper_offset
    FROM residuals WHERE trains GROUP BY lead_days HAVING count(*) >= 30
)
SELECT lead_days, train_pairs, count(residual) AS test_pairs, lower_offset, upper_offset,
       avg((residual BETWEEN lower_offset AND upper_offset)::INT) AS coverage
FROM bands LEFT JOIN (FROM residuals WHERE NOT trains) USING (lead_days)
GROUP BY ALL
