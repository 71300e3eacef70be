"""Identity and label checks on hand-made accounts (logins are made up for the test)."""

from __future__ import annotations

import datetime as dt

from helpers import raw_df, ts
from repopulse.operators.contributors import repo_bus_factor
from repopulse.operators.quality import account_login_changes, bot_label_drift
from repopulse.operators.staging import stage_events


def test_label_drift_and_login_changes(spark):
    rows = [
        ("1", "PushEvent", "alice", 1, "o/a", 10, ts(2024, 1, 1)),
        ("2", "PushEvent", "alice-bot", 1, "o/a", 10, ts(2024, 1, 5)),
        ("3", "PushEvent", "alice", 1, "o/a", 10, ts(2024, 1, 9)),       # back to a seen login
        ("4", "PushEvent", "Bob", 2, "o/b", 11, ts(2024, 1, 2)),
        ("5", "PushEvent", "bob", 2, "o/b", 11, ts(2024, 1, 3)),         # new case, same label
        ("6", "PushEvent", "renovate", 3, "o/c", 12, ts(2024, 1, 4)),
        ("7", "PushEvent", None, 3, "o/c", 12, ts(2024, 1, 6)),
    ]
    raw = raw_df(spark, rows)
    drift = [(r.actor_id, r.from_login, r.to_login, r.from_label, r.to_label, r.changed_at.day)
             for r in bot_label_drift(raw).collect()]
    assert drift == [(1, "alice", "alice-bot", "human", "bot", 5)]
    changes = sorted((r.actor_id, r.actor_login, r.events, r.logins) for r in account_login_changes(raw).collect())
    assert changes == [(1, "alice", 2, 2), (1, "alice-bot", 1, 2), (2, "Bob", 1, 2), (2, "bob", 1, 2)]


def test_bus_factor_counts_accounts_to_half_of_events(spark):
    rows, n = [], 0
    for repo, counts in (("o/solo", [5, 3, 1, 1]), ("o/pair", [3, 3, 2, 2])):
        for actor, count in enumerate(counts, start=1):
            for _ in range(count):
                n += 1
                rows.append((str(n), "PushEvent", f"dev{actor}", actor, repo, 1, ts(2024, 3, 1)))
    got = {r.repo_name: (r.events, r.contributors, r.bus_factor, r.top_share)
           for r in repo_bus_factor(stage_events(raw_df(spark, rows), dt.date(2024, 4, 1))).collect()}
    assert got == {"o/solo": (10, 4, 1, 0.5), "o/pair": (10, 4, 2, 0.3)}
