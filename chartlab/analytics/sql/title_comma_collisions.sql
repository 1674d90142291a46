-- Different playlist titles that comma replacement merges into one model.
SELECT replace(title, ',', '-') AS stored_title, count(DISTINCT title) AS n_variants,
       count(*) AS n_entries, count(DISTINCT video_id) AS n_videos,
       min(title) AS first_variant, max(title) AS last_variant
FROM ${playlist_entries} GROUP BY stored_title HAVING n_variants >= 2
