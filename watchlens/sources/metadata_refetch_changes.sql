, per_id AS (
    SELECT id,
        count(DISTINCT fetched_at) AS answers,
        arg_min_null(struct_pack(c := snippet.categoryId, ch := snippet.channelId, d := contentDetails.duration), fetched_at) AS first_answer,
        arg_max_null(struct_pack(c := snippet.categoryId, ch := snippet.channelId, d := contentDetails.duration), fetched_at) AS last_answer
    FROM video_items GROUP BY id
)
SELECT id AS video_id, answers,
    first_answer.c IS DISTINCT FROM last_answer.c AS category_changed,
    first_answer.ch IS DISTINCT FROM last_answer.ch AS channel_changed,
    first_answer.d IS DISTINCT FROM last_answer.d AS duration_changed
FROM per_id WHERE answers >= 2
