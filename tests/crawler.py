"""Test helper that crawls a mock site. Can also run as a standalone Spark application."""

import sys
import time
from pathlib import Path

from shotspark.plans.names.recovery import live_page_fetch
from shotspark.session import build_session
from shotspark.sources.pages import LivePages
from tests.leagues import make_profile_page


def crawl(spark, folder, hang_after=None):
    """Crawl a mock site for the dataset in ``folder / "in"``.

    Each URL returns 503 on its first request, and every answered request is logged to ``calls``.
    After ``hang_after`` responses, the site creates a ``hanging`` marker file and stops responding.
    """
    call_log = folder / "calls"
    html = make_profile_page("Jo", "Ode")

    def mock_get(url, timeout_seconds):
        served_urls = call_log.read_text().split()
        if len(served_urls) == hang_after:
            (folder / "hanging").touch()
            time.sleep(60)
            raise OSError("the site hangs")
        call_log.write_text("\n".join([*served_urls, url]))
        return (200, None, html) if url in served_urls else (503, None, "busy")

    call_log.touch()
    site = LivePages("test:", tasks=1, connections=1, get=mock_get)
    return live_page_fetch(spark, str(folder / "in"), str(folder / "out"), site=site)


if __name__ == "__main__":
    home = Path(sys.argv[1])
    settings = {
        "spark.checkpoint.dir": f"{home}/shared",
        "spark.local.dir": f"{home}/local",
    }
    crawl(build_session(local_cores=2, settings=settings), home, int(sys.argv[2]))
