"""Edge-case tests for the analytics modules, with hand-computed expected results."""

from millrace import schemas
from millrace.analytics import activity, engagement, history, journeys
from millrace.analytics.geography import resolve_home_countries
from tests.support import assert_rows_equal, at, event, create_df

USER_COUNTRY_SCHEMA = "user_id string, country_name string"


def day(offset: int):
    return at(days=offset).date()


def make_view_events(spark, **days_by_user):
    """Create one view event for each day offset listed for a user."""
    rows = [
        event("e", user_id, "view", at(days=offset))
        for user_id, days in days_by_user.items()
        for offset in days
    ]
    return create_df(spark, rows, schemas.EVENT)


def make_event_sequences(spark, **steps_by_user):
    """Create events from each user's (minute, event type) pairs."""
    rows = [
        event("e", user_id, event_type, at(minute))
        for user_id, steps in steps_by_user.items()
        for minute, event_type in steps
    ]
    return create_df(spark, rows, schemas.EVENT)


def versions(spark, *changes):
    """Build one user's version history from (minute, country code) pairs."""
    users_df = create_df(
        spark,
        [("ann", at(minute), code, None) for minute, code in changes],
        schemas.USER,
    )
    return history.user_versions(users_df, users_df)


def test_home_country_is_min_matched_country_name(spark):
    codes = [("ann", "ZZ"), ("ann", "??"), ("ann", "YY"), ("bo", "NN"), (None, "ZZ")]
    users_df = create_df(
        spark, [(user_id, None, code, None) for user_id, code in codes], schemas.USER
    )
    countries_df = create_df(
        spark, [("ZZ", "Zed"), ("YY", "Él"), ("NN", None)], schemas.COUNTRY
    )
    assert_rows_equal(
        resolve_home_countries(users_df, countries_df),
        [("ann", "Zed"), ("bo", "UNKNOWN")],
    )


def test_session_spans_thirty_minute_gap_and_midnight(spark):
    events_df = make_event_sequences(
        spark,
        ann=[
            (700, "view"),
            (700, None),
            (730, "purchase"),
            (760, "click"),
            (790.5, "login"),
        ],
    )
    assert_rows_equal(
        journeys.sessions(events_df),
        [
            ("ann", 1, at(700), at(760), None, "click", 4, 1),
            ("ann", 2, at(790.5), at(790.5), "login", "login", 1, 0),
        ],
    )


def test_funnel_steps_require_strictly_increasing_timestamps(spark):
    events_df = make_event_sequences(
        spark,
        buyer=enumerate(
            ["purchase", "login", "click", "view", "click", "purchase", "click"]
        ),
        too_early=enumerate(["login", "click", "view", "purchase", "click"]),
        tied=[(0, "login"), (1, "view"), (1, "click"), (2, "purchase")],
        backwards=enumerate(["view", "login"]),
        anonymous=enumerate(["view", "click", "purchase"]),
    )
    assert_rows_equal(journeys.daily_funnel(events_df), [(day(0), 4, 3, 2, 1, 0.25)])


def test_rolling_windows_count_calendar_days(spark):
    events_df = make_view_events(spark, ann=[0, 0], bo=[6, 7, 27, 28])
    assert_rows_equal(
        engagement.compute_rolling_active_users(events_df),
        [
            (day(0), 1, 1, 1, 1.0),
            (day(6), 1, 2, 2, 0.5),
            (day(7), 1, 1, 2, 0.5),
            (day(27), 1, 1, 2, 0.5),
            (day(28), 1, 1, 1, 1.0),
        ],
    )


def test_cohort_weeks_start_on_monday(spark):
    monday, sunday = -2, 4
    events_df = make_view_events(
        spark, ann=[monday, sunday + 1], bo=[sunday], cy=[monday - 1, monday + 14]
    )
    assert_rows_equal(
        engagement.compute_weekly_retention(events_df),
        [
            (day(monday), 0, 2, 2, 1.0),
            (day(monday), 1, 2, 1, 0.5),
            (day(monday - 7), 0, 1, 1, 1.0),
            (day(monday - 7), 3, 1, 1, 1.0),
        ],
    )


def test_profiles_cover_all_stored_users_as_of_report_date(spark):
    user_ids = ["ann", "ann", "bo", "cy"]
    users_df = create_df(
        spark, [(user_id, None, None, None) for user_id in user_ids], schemas.USER
    )
    events_df = make_view_events(
        spark, ann=[-18, -17, -17, -16, -14, -13], bo=[-14, 1], cy=[1], stranger=[0]
    )
    assert_rows_equal(
        engagement.build_user_profiles(users_df, events_df, day(0)),
        [
            ("ann", 6, 0, 5, 3, day(-18), day(-13), "active"),
            ("bo", 1, 0, 1, 1, day(-14), day(-14), "dormant"),
            ("cy", 0, 0, 0, 0, None, None, "never"),
        ],
    )


def test_device_shares_exclude_null_versions(spark):
    device_versions = [("ann", 0, 1), ("ann", 1, 10), ("bo", 0, 9), ("cy", 0, None)]
    users_df = create_df(
        spark,
        [(u, at(m), None, ("ios", v)) for u, m, v in device_versions],
        schemas.USER,
    )
    assert_rows_equal(
        engagement.compute_device_adoption(
            users_df, make_view_events(spark, ann=[0, 1])
        ),
        [("ios", None, 1, 0, None), ("ios", 9, 1, 0, 0.5), ("ios", 10, 1, 2, 1.0)],
    )


def test_top_user_ties_are_broken_by_user_id(spark):
    events_df = make_view_events(spark, ann=[0], Bo=[0], cy=[0, 1], stranger=[0])
    user_countries_df = create_df(
        spark,
        [(user_id, "Aye") for user_id in ("ann", "Bo", "cy")],
        USER_COUNTRY_SCHEMA,
    )
    assert_rows_equal(
        activity.rank_top_users(events_df, user_countries_df, places=2).drop(
            "week_start"
        ),
        [("Aye", 1, "cy", 2), ("Aye", 2, "Bo", 1), (None, 1, "stranger", 1)],
    )


def test_anomaly_threshold_of_three_times_daily_mean_is_exclusive(spark):
    baseline = {"surging": 70, "at the limit": 70, "too small": 69, None: 70}
    current = {"surging": 31, "at the limit": 30, "too small": 999}
    rows = [(day(-7), *volume) for volume in baseline.items()]
    rows += [(day(0), *volume) for volume in current.items()]
    volumes_df = create_df(
        spark, rows, "date date, country_name string, event_rows long"
    )
    assert_rows_equal(
        activity.detect_volume_anomalies(volumes_df),
        [(day(0), "surging", 31, 70, "surge"), (day(0), None, 0, 70, "drop")],
    )


def test_validity_periods_are_contiguous_and_skip_unchanged_versions(spark):
    versions_df = versions(
        spark, (0, "AA"), (0, "BB"), (5, "BB"), (9, None), (9.5, "BB")
    )
    assert_rows_equal(
        history.validity_periods(versions_df).select(
            "valid_from", "valid_to", "country_code"
        ),
        [(at(0), at(9), "BB"), (at(9), at(9.5), "UNKNOWN"), (at(9.5), None, "BB")],
    )


def test_country_moves_exclude_unknown_countries(spark):
    versions_df = versions(
        spark, *enumerate(["AA", None, "AA", "aa", "UNKNOWN", "AA", "aa"])
    )
    assert_rows_equal(
        history.country_moves(versions_df), [("AA", "aa", 2, 1), ("aa", "AA", 1, 1)]
    )
