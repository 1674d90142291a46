-- The video responses that tell a view count.
SELECT * FROM ${video_details} WHERE streams IS NOT NULL
