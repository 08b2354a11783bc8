"""Tests for login and account security queries. All IP and MAC addresses are synthetic."""

from datetime import date, timedelta

from tests.support import parse_timestamp, table, values
from tillhouse.plans import accounts, logins

START = parse_timestamp("2025-10-01")


def test_failure_burst_extends_exactly_ten_minutes_after_each_failure(spark):
    attempts = [("a", seconds, "failed") for seconds in (0, 0, 600, 1200, 1201)]
    attempts += [
        ("a", 300, "success"),
        ("a", 1801, "success"),
        ("a", 1801.000001, "failed"),
    ]
    attempts += [
        *[("b", seconds, "failed") for seconds in range(5)],
        ("b", 604.000001, "success"),
        ("b", 5, "FAILED"),
    ]
    rows = [
        (
            event_id,
            START + timedelta(seconds=seconds),
            user,
            None,
            status,
            [None, "192.0.2.1", "192.0.2.2"][event_id % 3],
        )
        for event_id, (user, seconds, status) in enumerate(attempts)
    ]
    assert values(
        accounts.find_failure_bursts(table(spark, "login_events", *rows))
    ) == [
        ("a", START, START + timedelta(seconds=1201), 5, 2, True),
        ("b", START, START + timedelta(seconds=4), 5, 2, False),
    ]


def test_account_linking_ignores_missing_and_placeholder_devices(spark):
    user_devices = [
        ("c", "AA"),
        ("b", "aa"),
        ("b", "bb"),
        ("a", "bb"),
        (None, "bb"),
        (None, "cc"),
        ("d", "cc"),
    ]
    user_devices += [
        (user, device)
        for user in "ad"
        for device in ("", None, accounts.PLACEHOLDER_DEVICE)
    ]
    rows = [
        {"user_id": user, "parameters": {"mac_address": device}}
        for user, device in user_devices
    ]
    groups = values(accounts.group_linked_accounts(table(spark, "login_events", *rows)))
    assert groups == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_users_without_signup_are_sorted_by_first_login(spark, medium_dir):
    first_logins = [
        row.first_login
        for row in logins.users_without_signup(spark, medium_dir).collect()
    ]
    assert first_logins == sorted(first_logins, key=lambda time: (time is None, time))


def test_login_summary_has_zero_counts_for_day_without_events(spark):
    logins_df = table(
        spark, "login_events", (1, "2025-10-01 23:59:59.9", "a"), (2, "2025-10-01", "a")
    )
    assert values(
        logins.summarize_logins(logins_df, date(2025, 10, 1)),
        "total_events",
        "unique_users",
    ) == [(2, 1)]
    assert values(logins.summarize_logins(logins_df, date(2025, 10, 2))) == [
        (0, 0, None, None)
    ]
