"""Catch-up ingest against reading the replies one by one. Replies and records are made up for the tests."""

import datetime as dt
import json
import random
from collections import defaultdict

from tests.builders import T0
from vitals.operators import pages as P
from vitals.plans import catch_up

SCHEMA = "run_id string, subject_id string, window_start timestamp, window_end timestamp, endpoint string, page_token string, attempt int, status_code int, body string"


def recorded_scan(r, scan, fault):
    """Replies of one scan, some after failed attempts, with the given fault on its last page."""
    pages, rows = r.choice([1, 1, 2, 3, 9]), []
    for page in range(pages):
        last = page == pages - 1
        body = {"records": [{"id": r.randrange(40), "updated_at": f"2025-12-{r.randrange(1, 20):02}T00:00:00Z"} for _ in range(r.randrange(4))]}
        if not last:
            body[r.choice(["nextToken", "next_token"])] = f"t{page + 1}"
        elif fault == "loop":
            body["nextToken"] = f"t{r.randrange(1, pages)}" if pages > 1 else "t9"
        elif fault == "silence":
            body["nextToken"] = "nobody"
        elif r.random() < 0.5:
            body |= {"nextToken": r.choice(["", None])}
            body |= {"records": None} if r.random() < 0.2 else {}
        text, tries = json.dumps(body), r.choice([0, 0, 1, 6])
        status = 200
        if last and fault == "cut":
            text = text[:-1]
        elif last and fault == "list":
            text = f"[{text}]"
        elif last and fault == "denied":
            status = 403
        elif last and fault == "busy":
            tries = 7
        rows += [(*scan, f"t{page}" if page else "", k + 1, r.choice([429, 500, 503]), "try later") for k in range(tries)]
        rows.append((*scan, f"t{page}" if page else "", tries + 1, status, text))
    return rows


def one_by_one(replies):
    """Records by window and scan; a window with any scan that does not end well has none."""
    answers, out, bad = {tuple(x[:5]) + (x[5], x[6]): x[7:] for x in replies}, defaultdict(list), set()
    for scan in {tuple(x[:5]) for x in replies}:
        token, seen, page, pos = "", set(), 0, 0
        while token is not None:
            tried = [answers.get((*scan, token, k)) for k in range(1, 8)]
            final = next((a for a in tried if a is None or a[0] not in (429, 500, 503)), None)
            try:
                body = json.loads(final[1]) if final and final[0] == 200 else None
            except ValueError:
                body = None
            if not isinstance(body, dict) or token in seen:
                bad.add(scan[:4])
                break
            page += 1
            seen.add(token)
            for record in body.get("records") or []:
                out[scan].append((*scan, page, pos, json.dumps(record, sort_keys=True)))
                pos += 1
            token = body.get("nextToken") or body.get("next_token") or None
    return {row for scan, rows in out.items() if scan[:4] not in bad for row in rows}, bad


def recorded(seed, scans=60):
    r, rows = random.Random(seed), []
    for k in range(scans):
        window = (f"run{k % 7}", f"s{k % 7}", T0 + dt.timedelta(days=k), T0 + dt.timedelta(days=k + 1))
        faulty = r.choice([None, None, "loop", "silence", "cut", "list", "denied", "busy"])
        for kind in ("cycle", "sleep"):
            rows += recorded_scan(r, (*window, kind), faulty if kind == "sleep" else None)
    r.shuffle(rows)
    return rows


def test_pages_equal_reading_one_by_one(spark):
    rows = recorded(3)
    want, bad = one_by_one(rows)
    records, failed = P.read_pages(spark.createDataFrame(rows, SCHEMA))
    got = {(*r[:4], r.endpoint, r.page_no, r.pos, json.dumps(json.loads(r.record_json), sort_keys=True)) for r in records.select(*P.SCAN, "page_no", "pos", "record_json").collect()}
    assert len(want) > 50 and len(bad) > 10
    assert got == want
    assert {tuple(r) for r in failed.select(*P.WINDOW).distinct().collect()} == bad


def test_merge_equals_one_record_after_another(spark):
    r = random.Random(5)
    time = lambda: r.choice([None, *(T0 + dt.timedelta(hours=h) for h in range(4))])
    held = {("cycle", "s", str(k)): (time(), f"held{k}") for k in range(20)}
    fetched = [("cycle", "s", str(r.randrange(40)), time(), f"new{n}", T0, "run", T0, 1, n) for n in range(200)]
    state, outcome = dict(held), {}
    for *key, at, payload, _, _, _, _, _ in fetched:
        key = tuple(key)
        stored = state.get(key)
        if stored is None or at is None or stored[0] is None or at >= stored[0]:
            state[key] = (at or (stored and stored[0]), payload)
            outcome[key] = "inserted" if key not in held else "updated"
        else:
            outcome.setdefault(key, "kept")
    store = spark.createDataFrame([(*k, *v) for k, v in held.items()], catch_up.STORED)
    frame = spark.createDataFrame(fetched, f"{catch_up.STORED}, window_end timestamp, run_id string, window_start timestamp, page_no int, pos int")
    got = {tuple(x[:3]): tuple(x[3:6]) for x in catch_up.merge_fetched(store, frame).collect()}
    assert got == {k: (o, state[k][0], None if o == "kept" else state[k][1]) for k, o in outcome.items()}
    assert set(outcome.values()) == {"inserted", "updated", "kept"}


def test_record_keys_as_sent(spark):
    sent = ['{"cycle_id": 7, "sleep_id": "a"}', '{"cycleId": "7"}', '{"cycle": 7}', '{"cycle": {"id": 7}, "sleep_id": "b"}', '{"cycle.id": 7}', '{"sleep_id": "c"}']
    rows = [("recovery", s) for s in sent] + [("cycle", '{"id": 100000107}'), ("sleep", '{"id": null}')]
    got = [r[0] for r in spark.createDataFrame(rows, "endpoint string, record_json string").select(catch_up.sent_record_key()).collect()]
    assert got == ["7:a", "7", "7", "7:b", "7", None, "100000107", None]
