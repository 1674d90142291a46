"""Explicit schemas for the input tables. Schema inference is never used."""

# The eight fields of a chart record, in CSV column order.
RECORD_TYPES = {
    "id": "bigint",
    "date_time": "string",
    "title": "string",
    "artist": "string",
    "likes": "bigint",
    "comments": "bigint",
    "streams": "bigint",
    "position": "int",
}
RECORD_FIELDS = list(RECORD_TYPES)
RECORD = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())
CSV_HEADER = [
    "Id",
    "DateTime",
    "Title",
    "Artist",
    "Likes",
    "Comments",
    "Streams",
    "Position",
]

CHART_ROWS = f"row_seq bigint, chart_id bigint, {RECORD}"
REJECTED_ROWS = f"{CHART_ROWS}, reason string"
CSV_LINES = "line_id bigint, file_id bigint, line_no bigint, line string"
MESSAGES = "msg_offset bigint, chart_id bigint, msg_time timestamp_ntz, value binary"
TEXT_LINES = "value string"
POSTS = "post_id bigint, chart_id bigint, received_at timestamp_ntz, body string"
PLAYLIST_HEADERS = (
    "poll_id bigint, chart_id bigint, fetched_at timestamp_ntz, body string"
)
PLAYLIST_RESPONSES = """
    poll_id bigint, chart_id bigint, polled_at timestamp_ntz,
    items array<struct<snippet: struct<title: string, resourceId: struct<videoId: string>>>>
"""
VIDEO_RESPONSES = """
    response_id bigint, poll_id bigint, video_id string, fetched_at timestamp_ntz,
    items array<struct<
        snippet: struct<title: string>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>>>
"""

TABLES = {
    "chart_rows": CHART_ROWS,
    "chart_csv_lines": CSV_LINES,
    "topic_messages": MESSAGES,
    "collector_posts": POSTS,
    "playlist_headers": PLAYLIST_HEADERS,
    "playlist_responses": PLAYLIST_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
}
