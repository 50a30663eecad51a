SELECT person, activity_hash, "time",
    timezone('America/New_York', timezone('UTC', "time")) AS time_local
FROM history
