SELECT lead_days, least(stated_percent // 10 * 10, 90)::INT AS probability_bin, count(*) AS pairs,
       avg(stated_percent) / 100 AS mean_probability, avg(outcome) AS observed_frequency,
       avg(pow(stated_percent / 100 - outcome, 2)) AS brier_score
FROM ${rain_outcomes}
WHERE lead_days IS NOT NULL
GROUP BY ALL
