SELECT * FROM {{_api_rides}}
