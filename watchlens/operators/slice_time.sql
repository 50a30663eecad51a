SELECT person, activity_hash, time_eat FROM history
WHERE time_eat >= TIMESTAMP '2024-01-01' AND time_eat < TIMESTAMP '2025-01-01'
  AND time_eat >= TIMESTAMP '2024-02-01' AND time_eat < TIMESTAMP '2024-03-01'
