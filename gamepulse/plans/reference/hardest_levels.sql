SELECT * FROM {{level_difficulty_rank}} WHERE level_rank <= 10
