WITH revisions AS (
    SELECT report.lead_days,
           winner.temperature_fahrenheit - report.temperature_fahrenheit AS revision
    FROM ${hourly_reports} AS report
    JOIN ${winning_hourly_reports} AS winner USING (location, observation_timestamp)
    WHERE report.lead_days IS NOT NULL
      AND (report.source_file <> winner.source_file OR report.position <> winner.position)
      AND report.temperature_fahrenheit BETWEEN -50 AND 130
      AND winner.temperature_fahrenheit BETWEEN -50 AND 130
)
SELECT lead_days, count(*) AS pairs, avg(revision) AS mean_revision,
       avg(abs(revision)) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision
FROM revisions
GROUP BY ALL
