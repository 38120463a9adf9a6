import posixpath
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from urllib.parse import unquote

import pytest

from placetag.llm.url_filter import evaluate_captures, build_validity_intervals
from tests.helpers import get_physical_plan, collect_row_counts

ENTRIES = "list_name string, pattern string, action string, dated_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES = "url string, fetched_at timestamp_ntz"


def day(number):
    return None if number is None else datetime(1969, 10, 1) + timedelta(days=number)


def entry(pattern, action, effective_day, expires=None, list_name="main"):
    return list_name, pattern, action, day(effective_day), day(expires)


def brute_force(url, fetched_at, entries):
    """Replay the change log up to `fetched_at` and apply the most specific active rule matching the URL."""
    host, _, path = url.removeprefix("http://").partition("/")
    state = {}
    for list_name, pattern, action, dated_at, expires_at in sorted(
        entries,
        key=lambda row: (
            row[3],
            ["remove", "allow", "block"].index(row[2]),
            row[4] or datetime.max,
        ),
    ):
        domain, _, prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if matches_url and dated_at <= fetched_at:
            is_active = action != "remove" and fetched_at < (expires_at or datetime.max)
            state[list_name, pattern] = is_active and (len(domain), len(prefix), action)
    active_rules = sorted(filter(None, state.values()))
    return (
        url,
        fetched_at,
        len(active_rules),
        not active_rules or active_rules[-1][2] == "allow",
    )


def test_builds_validity_intervals_from_entries(frame):
    entries = [
        entry("a.test", "block", 0),
        entry("A.test.", "block", 0),
        entry("a.test", "remove", 0),
        entry("a.test", "remove", 200),
        entry("a.test", "allow", 201, expires=500),
        entry("https://a.test/", "block", 400),
        entry("b.test/x/", "block", 5, expires=9),
        entry("c.test", "block", 5, expires=5),
        *(
            entry(None, "block", 1),
            entry("", "block", 1),
            entry("a.test", None, 1),
            entry("a.test", "remove", None),
        ),
    ]
    result = build_validity_intervals(frame(entries, ENTRIES)).select(
        "pattern", "action", "valid_from", "valid_to"
    )
    expected = [
        ("a.test", "block", 0, 200),
        ("a.test", "allow", 201, 400),
        ("a.test", "block", 400, None),
    ]
    assert collect_row_counts(result) == Counter(
        (*row[:2], *map(day, row[2:]))
        for row in [*expected, ("b.test/x", "block", 5, 9)]
    )


@pytest.mark.parametrize("budget", ["spark", "tiny_budget"])
def test_random_change_logs_match_brute_force(frame, request, budget):
    request.getfixturevalue(budget)
    choice = random.Random(2).choice
    actions = ["block", "allow", "remove"]
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        entry(
            choice(hosts) + choice(paths),
            choice(actions),
            effective_day,
            choice([None, effective_day + 20]),
            choice(["m", None]),
        )
        for effective_day in (5 * choice(range(40)) for _ in range(150))
    ]
    captures = [
        (
            f"http://{choice(hosts + hosts[:1] * 3)}{choice(paths)}",
            day(choice(range(-5, 230))),
        )
        for _ in range(900)
    ]
    result = evaluate_captures(
        frame(captures, CAPTURES), frame(entries, ENTRIES), slice_days=7
    )
    expected = Counter(brute_force(*capture, entries) for capture in captures)
    assert (
        collect_row_counts(result.select("url", "fetched_at", "n_entries", "kept"))
        == expected
    )
    assert not any(
        node in get_physical_plan(result)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_percent_encoding_does_not_bypass_path_rules(frame):
    entries = [
        entry(f"a.test/{path}", "block", 0)
        for path in ("café", "%7Eme", "c++", "x%2fy", "%E9")
    ]
    blocked = [
        "caf%C3%A9",
        "caf%c3%a9/%zz",
        "%63afé/menu",
        "~me",
        "%7eme",
        "c%2B+",
        "x%2Fy",
        "%E9",
    ]
    allowed = ["caf%25C3%25A9", "c%20%20", "x/y", "x%252Fy", "café%2Fmenu", "%E8", "%"]
    captures = frame(
        [(f"a.test/{path}", day(1)) for path in blocked + allowed], CAPTURES
    )
    result = evaluate_captures(captures, frame(entries, ENTRIES)).select("url", "kept")
    assert collect_row_counts(result) == Counter(
        (f"a.test/{path}", path in allowed) for path in blocked + allowed
    )


def test_dot_segments_resolve_like_posix_paths(frame):
    paths = [
        "/".join(segments)
        for depth in range(5)
        for segments in product(["p", "q", ".", "..", "%2e%2E"], repeat=depth)
    ]
    captures = frame([(f"a.test/{path}", day(1)) for path in paths], CAPTURES)
    result = evaluate_captures(
        captures, frame([entry("a.test/x/../p/q", "block", 0)], ENTRIES)
    ).select("url", "kept")
    resolved = {
        f"a.test/{path}": posixpath.normpath(unquote(f"/{path}")) for path in paths
    }
    assert collect_row_counts(result) == Counter(
        (url, not path.startswith("/p/q")) for url, path in resolved.items()
    )


def test_host_parsing_matches_browser_rules(frame):
    blocked = [
        "http://%41.te%73t/p",
        "http://www%2Ea.test/p",
        "http://a。test/p",
        r"http:\\a.test\p\@b.test",
    ]
    allowed = [
        r"http://b.test\@a.test/p",
        "http://a.test%2Fp",
        "http://a%252Etest/p",
        "http://a.test%/p",
    ]
    captures = frame([(url, day(1)) for url in blocked + allowed], CAPTURES)
    result = evaluate_captures(
        captures, frame([entry("a.test/p", "block", 0)], ENTRIES)
    ).select("url", "kept")
    assert collect_row_counts(result) == Counter(
        (url, url in allowed) for url in blocked + allowed
    )


def test_edge_case_rows(frame):
    # The username and password are dummy test credentials.
    blocked = [
        "HTTPS://me:pw@WWW.A.test.:8080/x?y#z",
        "a.test",
        " //a.test?q=/",
        "a.test",
        "a.test" + "/x" * 50_000,
    ]
    allowed = [
        None,
        "",
        "not a url",
        "http://b.test/a.test",
        "http://a.test@b.test",
        "http://[::1]/",
        "a.test.evil",
    ]
    rows = [(url, day(1), "x", "y", "z") for url in blocked + allowed] + [
        ("a.test", None, None, None, None)
    ]
    captures = frame(rows, f"{CAPTURES}, kept string, slice string, fact_key string")
    result = evaluate_captures(
        captures, frame([entry("a.test", "block", 1)], ENTRIES).drop("expires_at")
    )
    expected = Counter(
        (url, fetched_at, *rest[1:], url not in blocked or fetched_at is None)
        for url, fetched_at, *rest in rows
    )
    assert (
        collect_row_counts(
            result.select("url", "fetched_at", "slice", "fact_key", "kept")
        )
        == expected
    )


def test_empty_tables(frame):
    assert (
        evaluate_captures(
            frame([], CAPTURES), frame([entry("a.test", "block", 1)], ENTRIES)
        ).collect()
        == []
    )
    assert (
        evaluate_captures(frame([("a.test", day(1))], CAPTURES), frame([], ENTRIES))
        .first()
        .kept
    )
