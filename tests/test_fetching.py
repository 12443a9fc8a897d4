"""Fetching feed bodies: which failures are tried again (made-up replies, no service is called)."""

import datetime as dt
import io
import os
import tempfile
import time
import urllib.error
import urllib.request

import pytest

from airgrid.sources.feeds import fetch_payloads, http_get, plan_requests
from airgrid.sources.tables import locations_frame


@pytest.fixture
def replies(monkeypatch):
    """Replies to give in turn: (status, body)."""
    waiting = []

    def answer(url, timeout):
        status, body = waiting.pop(0)
        if status != 200:
            raise urllib.error.HTTPError(url, status, "", {}, io.BytesIO(body))
        return io.BytesIO(body)

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    monkeypatch.setattr(time, "sleep", lambda seconds: None)
    return waiting


def test_busy_services_are_asked_again(replies):
    replies += [(429, b"busy"), (503, b"down"), (200, b"good")]
    assert http_get("http://feed.test") == "good"


def test_the_last_failure_and_refusals_are_returned(replies):
    replies += [(503, b"1"), (503, b"2"), (503, b"3"), (400, b"refused"), (200, b"never asked for")]
    assert http_get("http://feed.test") == "3"
    assert http_get("http://feed.test") == "refused"
    assert len(replies) == 1


def test_each_request_is_sent_once(spark, scratch):
    def transport(url):
        tempfile.mkstemp(dir=scratch)
        return "{}"

    places = locations_frame(spark, {"Alpha": (1.0, 2.0), "Beta": (3.0, 4.0)})
    payloads = fetch_payloads(plan_requests(places), 1, transport)
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert payloads.count() == len(payloads.collect()) == len(os.listdir(scratch)) == 4
    assert all(abs(now - r["requested_at"]) < dt.timedelta(minutes=5) for r in payloads.collect())
