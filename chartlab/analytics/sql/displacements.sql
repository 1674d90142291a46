-- How often each video (target) took the place of another (source) from below or from outside.
WITH listed AS ${listed_videos}
SELECT loser.video_id AS source, winner.video_id AS target, count(*) AS weight
FROM listed loser
JOIN listed winner ON winner.chart_id = loser.chart_id AND winner.poll_no = loser.poll_no + 1
                  AND winner.position = loser.position
LEFT JOIN listed former ON former.chart_id = loser.chart_id AND former.poll_no = loser.poll_no
                       AND former.video_id = winner.video_id
WHERE former.position IS NULL OR former.position > winner.position
GROUP BY ALL
