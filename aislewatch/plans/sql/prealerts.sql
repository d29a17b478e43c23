WITH levels AS {{channel_levels}}
FROM {{prealerts_at_levels}}
