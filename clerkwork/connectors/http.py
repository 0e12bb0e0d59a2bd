"""Minimal HTTP client that returns failures as values instead of raising exceptions."""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Mapping
from http.client import HTTPException
from queue import Empty, SimpleQueue
from threading import Thread
from typing import NamedTuple
from urllib.error import HTTPError

from pyspark.sql import SparkSession

MAX_REPLY_BYTES = 4 << 20


class HttpResponse(NamedTuple):
    status: int | None
    """None if no response was received; ``body`` then holds the error message."""
    body: str

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status <= 299


def request(
    url: str,
    timeout: float,
    body: str | None = None,
    headers: Mapping[str, str] | None = None,
) -> HttpResponse:
    """Send a GET request, or a POST if ``body`` is given. ``timeout`` is the total time in seconds."""
    # URLs come from hand-edited files, and urllib would also open file: and ftp: URLs.
    if not url.lower().startswith(("http://", "https://")):
        return HttpResponse(None, f"not an HTTP URL: {url}")
    responses: SimpleQueue[HttpResponse] = SimpleQueue()
    # A socket timeout resets on every byte, so use a worker thread to enforce the total timeout.
    Thread(
        target=lambda: responses.put(_send_request(url, timeout, body, headers)),
        daemon=True,
    ).start()
    try:
        return responses.get(timeout=timeout)
    except Empty:
        return HttpResponse(None, f"TimeoutError: after {timeout}")


def _send_request(
    url: str, timeout: float, body: str | None, headers: Mapping[str, str] | None
) -> HttpResponse:
    deadline = time.monotonic() + timeout
    try:
        http_request = urllib.request.Request(
            url, body and body.encode(), dict(headers or {})
        )
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            content = bytearray()
            while chunk := response.read1(1 << 16):
                content += chunk
                if time.monotonic() > deadline:
                    raise TimeoutError(f"after {timeout}")
                if len(content) > MAX_REPLY_BYTES:
                    raise ValueError(
                        f"the reply is longer than {MAX_REPLY_BYTES} bytes"
                    )
            charset = response.headers.get_content_charset("utf-8")
            return HttpResponse(response.status, content.decode(charset, "replace"))
    except (OSError, HTTPException, ValueError, LookupError) as error:
        return HttpResponse(None, f"{type(error).__name__}: {error}")


def require_speculation_disabled(spark: SparkSession) -> None:
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise ValueError("turn spark.speculation off; it would make requests twice")
