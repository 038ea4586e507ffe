SELECT * EXCLUDE (last_posted) FROM {{stream_daily_activity}}
