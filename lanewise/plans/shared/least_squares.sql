-- Aggregates: the fit of `label` to travel time and speed, null unless it is unique.
var_pop(avg_measured_time) AS tt, var_pop(avg_speed) AS ss,
covar_pop(avg_measured_time, avg_speed) AS ts,
covar_pop(avg_measured_time, label) AS tl, covar_pop(avg_speed, label) AS sl,
CASE WHEN tt * ss - ts * ts > 1e-12 * tt * ss THEN tt * ss - ts * ts END AS determinant,
(tl * ss - sl * ts) / determinant AS coef_time,
(sl * tt - tl * ts) / determinant AS coef_speed,
avg(label) - coef_time * avg(avg_measured_time) - coef_speed * avg(avg_speed) AS intercept
