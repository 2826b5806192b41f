"""A made-up API response page of twelve posts that exercises the edge cases of the rules."""

import datetime as dt
import json

EDGE_POSTS = [
    {"id": "p01", "created_time": "2024-01-05T10:00:00+0000", "message": "Hello world", "description": "FREE coffee, free tea!", "link": "https://example.com/1", "comments": {"summary": {"total_count": 10}}},
    {"id": "p02", "created_time": "2024-01-05T10:00:00+0000", "message": "Hello world", "description": "The freedom of coffee", "link": "https://example.com/2", "comments": {"summary": {"total_count": 10}}},
    {"id": "p03", "created_time": "2024-01-05T18:30:00+0000"},
    {"id": "p04", "created_time": "2024-01-31T23:30:00+0000", "message": "", "description": "", "link": "https://example.com/4", "comments": {"summary": {"total_count": 0}}},
    {"id": "p05", "created_time": "2024-03-01T01:00:00+0300", "message": "hi\U0001F60A\U0001F622", "description": "tea\U0001F60A \U0001F622", "comments": {"summary": {"total_count": 1}}},
    {"id": "p06", "created_time": "2023-01-10T08:00:00+0000", "message": "مرحبا", "description": "آمن سماء", "link": "https://example.com/6", "comments": {"summary": {"total_count": 2}}},
    {"id": "p07", "created_time": "2024-02-29T12:00:00+0000", "message": "123", "description": "123 !!!", "link": "https://example.com/7", "comments": {"summary": {"total_count": 2}}},
    {"id": "p08", "created_time": "2024-02-29T13:00:00+0000", "description": " not good", "link": "https://example.com/8", "comments": {"summary": {"total_count": 2}}},
    {"id": "p09", "created_time": "2024-03-02T09:00:00+0000", "message": "Don't stop", "description": "Don't stop café", "comments": {"summary": {"total_count": 2}}},
    {"id": "p10", "created_time": "2024-03-03T09:00:00+0000", "message": "Bye", "description": "coffee \U0001F603", "link": "https://example.com/10", "comments": {"summary": {}}},
    {"id": "p11", "created_time": "2024-03-04T09:00:00+0000", "message": "Bye", "description": "coffee coffee tea cake", "link": "https://example.com/11", "comments": {"summary": {"total_count": 5}}},
    {"id": "p12", "created_time": "2024-03-05T09:00:00+0000", "message": None, "description": None, "comments": {"summary": {"total_count": 1}}},
]

RESPONSE_COLUMNS = "response_id string, account_id bigint, page_number int, fetched_at timestamp, landed_at timestamp, http_status int, body string"

FETCHED = dt.datetime(2024, 3, 6, 12, 0, 0)


def response_row(response_id, body, status=200, account_id=1):
    return (response_id, account_id, 1, FETCHED, FETCHED, status, body)


def edge_responses(spark):
    body = json.dumps({"id": "owner", "posts": {"data": EDGE_POSTS}}, ensure_ascii=False)
    return spark.createDataFrame([response_row("2024-03-06/1/p001-0001.json", body)], RESPONSE_COLUMNS)
