-- `direction` is 1 if a channel fails high and -1 if it fails low.
SELECT channel, direction, hard_limit::DOUBLE AS hard_limit, soft_margin::DOUBLE AS soft_margin,
       critical_level::DOUBLE AS critical_level, min_slope::DOUBLE AS min_slope
FROM (VALUES ('motor_temp', 1, 55, -10, 85, 0.5),
             ('motor_current', 1, 2.5, -0.5, 4.5, 0.05),
             ('battery_pct', -1, 20, 10, 10, -2))
     AS levels(channel, direction, hard_limit, soft_margin, critical_level, min_slope)
