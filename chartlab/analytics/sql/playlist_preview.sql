-- Title, views and likes of the first five entries of each chart.
SELECT chart_id, position, poll_id, video_id, title, raw.viewCount AS views, raw.likeCount AS likes,
       concat_ws(chr(10), 'Title: ' || coalesce(title, 'None'),
                          'Views: ' || coalesce(raw.viewCount, 'None'),
                          'Likes: ' || coalesce(raw.likeCount, 'None')) AS report
FROM ${resolved_entries} WHERE position <= 5
QUALIFY rank() OVER (PARTITION BY chart_id ORDER BY polled_at DESC, poll_id DESC) = 1
