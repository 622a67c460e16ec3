, days AS (
    SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS template, log_date AS d, count(*) AS n, count_if(level = 'FATAL') AS f
    FROM entries WHERE log_date IS NOT NULL AND level IS NOT NULL GROUP BY ALL
), sides AS (
    SELECT a.template, a.d, sum(b.n) FILTER (b.d < a.d)::BIGINT AS nb, sum(b.n) FILTER (b.d >= a.d)::BIGINT AS ns,
           sum(b.f) FILTER (b.d < a.d) / nb AS sb, sum(b.f) FILTER (b.d >= a.d) / ns AS ss, sum(b.f) / sum(b.n) AS p
    FROM days a JOIN days b USING (template) GROUP BY a.template, a.d
), splits AS (
    SELECT *, (nb * ns / (nb + ns)) * (sb - ss) ** 2 / (p * (1 - p)) AS strength FROM sides WHERE nb > 0 AND p > 0 AND p < 1
), best AS (
    SELECT *, max(strength) OVER (PARTITION BY template) AS most FROM splits
)
SELECT template, d AS changed_on, nb AS n_before, ns AS n_since, sb AS share_before, ss AS share_since, strength
FROM best WHERE most >= 30 AND strength >= most * (1 - 1e-9) QUALIFY row_number() OVER (PARTITION BY template ORDER BY d) = 1
