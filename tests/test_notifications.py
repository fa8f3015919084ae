"""Test notifications against a step-by-step simulation of the alert router."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from ridemeter.monitoring.notifications import (
    GROUP_KEY,
    DEFAULT_ROUTING,
    RoutingConfig,
    compute_notifications,
)
from ridemeter.sources.feeds import load
from tests.support import assert_rows_equal, timestamp_at, make_df, values


def simulate_notifications(posts, routing):
    groups = defaultdict(lambda: defaultdict(list))
    for post in posts:
        end_times = groups[tuple(post[name] or "" for name in GROUP_KEY)][
            post["starts_at"], post["instance"] or ""
        ]
        end_times += [post["ends_at"]] if post["ends_at"] else []
    horizon = max(post["received_at"] for post in posts)
    far_future = horizon + timedelta(days=999)

    notifications = []
    for group, posted_end_times in groups.items():
        end_times = {
            alert: max(times, default=far_future)
            for alert, times in posted_end_times.items()
        }
        closed_at = None
        for start in sorted(
            alert[0] for alert, end in end_times.items() if end > alert[0]
        ):
            if closed_at and start <= closed_at:
                continue
            check_time, notified_alerts, last_notified_at = (
                start + timedelta(seconds=routing.group_wait),
                set(),
                None,
            )
            while check_time <= horizon:
                firing = {
                    alert
                    for alert, end in end_times.items()
                    if alert[0] <= check_time < end
                }
                repeat_due = (
                    firing
                    and last_notified_at
                    and (check_time - last_notified_at).total_seconds()
                    >= routing.repeat_interval
                )
                if reason := (
                    "new"
                    if firing - notified_alerts
                    else (
                        "resolved"
                        if notified_alerts - firing
                        else "repeat" if repeat_due else None
                    )
                ):
                    notifications.append((*group, check_time, reason, len(firing)))
                    notified_alerts = firing
                    last_notified_at = check_time
                if not firing:
                    break
                check_time += timedelta(seconds=routing.group_interval)
            closed_at = check_time
    return notifications


def make_alert_post(name, start, end, instance="a", cluster=None, received=0):
    timestamps = {
        "starts_at": timestamp_at(start),
        "ends_at": None if end is None else timestamp_at(end),
        "received_at": timestamp_at(received),
    }
    return {
        "alert_name": name,
        "cluster_name": cluster,
        "service": "api",
        "instance": instance,
        **timestamps,
    }


def test_emits_new_repeat_and_resolved_notifications(spark):
    posts = [
        make_alert_post("Down", 0, None),
        make_alert_post("Down", 0, 15_000, received=99_999),
        make_alert_post("Blip", 0, 30),
    ]
    assert values(
        compute_notifications(make_df(spark, "alert_posts", posts)),
        "notified_at",
        "reason",
        "firing_count",
    ) == [
        (timestamp_at(30), "new", 1),
        (timestamp_at(14_430), "repeat", 1),
        (timestamp_at(15_030), "resolved", 0),
    ]


@pytest.mark.parametrize(
    "routing",
    [
        DEFAULT_ROUTING,
        RoutingConfig(group_wait=90, group_interval=60, repeat_interval=200),
    ],
)
def test_flapping_alerts_match_simulation_across_page_boundaries(spark, routing):
    rng = random.Random(6)
    posts = []
    for group in range(40):
        start = 0
        for _ in range(50):
            start += rng.choice([0, 15, 30, 60, 90, 270, 300, 330 if group % 2 else 45])
            end = (
                None
                if rng.random() < 0.004
                else start + rng.choice([-15, 0, 15, 30, 30, 45, 60, 60, 330])
            )
            posts.append(
                make_alert_post(
                    f"g{group}",
                    start,
                    end,
                    rng.choice(["a", "", None]),
                    rng.choice(["", None]),
                    6_330,
                )
            )
    expected = simulate_notifications(posts, routing)
    assert len(expected) > 500
    assert_rows_equal(
        compute_notifications(
            make_df(spark, "alert_posts", posts), routing, page_size=8
        ),
        expected,
    )
