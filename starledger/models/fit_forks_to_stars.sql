SELECT language, count(*) AS repos, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    corr(y, x) ** 2 AS r_squared
FROM (
    SELECT language, ln(1.0::DOUBLE + stars) AS x, ln(1.0::DOUBLE + forks) AS y
    FROM stored WHERE usable AND stars >= 0 AND forks >= 0
)
GROUP BY language
HAVING repos >= 10 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
