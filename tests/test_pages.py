"""Tests for API response parsing. All response bodies, including malformed ones, are synthetic."""

import json

from tests.support import create_df, collect_sorted_rows
from tillhouse.ingest.paging import build_cursor_chains


def responses(spark, *bodies, status=200):
    rows = [(page_id, "payments", status, body) for page_id, body in enumerate(bodies)]
    return create_df(
        spark, "page_id BIGINT, entity STRING, http_status INT, body STRING", rows
    )


def test_pagination_matches_cursors_verbatim_and_requires_boolean_has_more(spark):
    cursors = [None, "1700000000.50", "1e999", '{"after": [1, 2.0]}', "7"]
    bodies = [
        f'{{"data": [], "has_more": true, "next_cursor": {cursor}}}'
        for cursor in cursors[1:]
    ]
    bodies.append('{"has_more": "true", "next_cursor": "8"}')
    rows = [
        (page_id, "orders", cursor, 200, body)
        for page_id, (cursor, body) in enumerate(zip(cursors, bodies))
    ]
    pages_df = create_df(
        spark,
        "page_id BIGINT, entity STRING, request_cursor STRING, http_status INT, body STRING",
        rows,
    )
    assert collect_sorted_rows(build_cursor_chains(pages_df), "page_no", "ending") == [
        *((n, "continues") for n in range(1, 5)),
        (5, "last"),
    ]
