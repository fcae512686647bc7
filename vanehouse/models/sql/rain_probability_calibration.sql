-- The isotonic fit at a point is the greatest, over starts up to it, of the least mean of a stretch
-- from that start to an end at or after it.
WITH points AS (
    SELECT stated_percent, count(*) AS pairs, sum(outcome) AS wet,
           sum(count(*)) OVER so_far AS pairs_so_far, sum(sum(outcome)) OVER so_far AS wet_so_far
    FROM ${rain_outcomes} GROUP BY stated_percent
    WINDOW so_far AS (ORDER BY stated_percent)
), stretches AS (
    SELECT high.stated_percent,
           min((high.wet_so_far - low.wet_so_far + low.wet)
               / (high.pairs_so_far - low.pairs_so_far + low.pairs))
               OVER (PARTITION BY low.stated_percent ORDER BY high.stated_percent DESC)
               AS least_mean
    FROM points AS low JOIN points AS high ON low.stated_percent <= high.stated_percent
)
SELECT stated_percent, pairs, wet / pairs AS observed_frequency,
       max(least_mean) AS calibrated_probability
FROM points JOIN stretches USING (stated_percent)
GROUP BY ALL
