"""Reference SQL (DuckDB dialect) stating exactly what queries return.

The statements live beside each query's code; this module gathers them by
query name and fills in the shared staged-table and star fragments. Each
statement reads the delivered tables as views named after them
(``listen_events``, ``song_catalog``, ...).
"""

from __future__ import annotations

from tunestar.operators import accounts, activity, checks, sketches, songs, staging, star, users


def render(sql: str) -> str:
    return sql.replace("{staged}", staging.STAGED_TABLES_SQL).replace("{star}", star.FACT_ROWS_SQL)


_RAW = {
    "stage_songs": staging.STAGE_SONGS_SQL,
    "build_users": star.BUILD_USERS_SQL,
    "build_users_latest": star.BUILD_USERS_LATEST_SQL,
    "build_songs": star.BUILD_SONGS_SQL,
    "build_songs_keyed": star.BUILD_SONGS_KEYED_SQL,
    "build_artists": star.BUILD_ARTISTS_SQL,
    "build_artists_keyed": star.BUILD_ARTISTS_KEYED_SQL,
    "build_time": star.BUILD_TIME_SQL,
    "build_time_from_plays": star.BUILD_TIME_FROM_PLAYS_SQL,
    "number_songplays_dense": star.NUMBER_SONGPLAYS_DENSE_SQL,
    "check_primary_keys": checks.CHECK_PRIMARY_KEYS_SQL,
    "star_orphans": checks.STAR_ORPHANS_SQL,
    "check_required_columns": checks.CHECK_REQUIRED_COLUMNS_SQL,
    "daily_active_users": activity.DAILY_ACTIVE_USERS_SQL,
    "plays_by_level_daily": activity.PLAYS_BY_LEVEL_DAILY_SQL,
    "weekday_hour_heatmap": activity.WEEKDAY_HOUR_HEATMAP_SQL,
    "error_rate_daily": activity.ERROR_RATE_DAILY_SQL,
    "user_agent_breakdown": activity.USER_AGENT_BREAKDOWN_SQL,
    "session_summary": activity.SESSION_SUMMARY_SQL,
    "page_transitions": activity.PAGE_TRANSITIONS_SQL,
    "peak_concurrent_plays": activity.PEAK_CONCURRENT_PLAYS_SQL,
    "user_listening_profile": users.USER_LISTENING_PROFILE_SQL,
    "repeat_listens": users.REPEAT_LISTENS_SQL,
    "free_to_paid_conversion": users.FREE_TO_PAID_CONVERSION_SQL,
    "churned_users": users.CHURNED_USERS_SQL,
    "weekly_retention_cohorts": users.WEEKLY_RETENTION_COHORTS_SQL,
    "new_vs_returning_daily": users.NEW_VS_RETURNING_DAILY_SQL,
    "rolling_7day_active_users": users.ROLLING_7DAY_ACTIVE_USERS_SQL,
    "churn_features": users.CHURN_FEATURES_SQL,
    "listening_streaks": users.LISTENING_STREAKS_SQL,
    "top_songs_per_day": songs.TOP_SONGS_PER_DAY_SQL,
    "top_artists_by_state": songs.TOP_ARTISTS_BY_STATE_SQL,
    "weekly_song_trends": songs.WEEKLY_SONG_TRENDS_SQL,
    "song_feedback": songs.SONG_FEEDBACK_SQL,
    "song_cooccurrence_similar": songs.SONG_COOCCURRENCE_SIMILAR_SQL,
    "artist_plays_by_state_share": songs.ARTIST_PLAYS_BY_STATE_SHARE_SQL,
    "hourly_error_spikes": activity.HOURLY_ERROR_SPIKES_SQL,
    "account_funnels": accounts.ACCOUNT_FUNNELS_SQL,
    "session_length_by_level": accounts.SESSION_LENGTH_BY_LEVEL_SQL,
    "shared_accounts": accounts.SHARED_ACCOUNTS_SQL,
    "plays_by_release_decade": songs.PLAYS_BY_RELEASE_DECADE_SQL,
    "approx_distinct_listeners_per_song": sketches.APPROX_DISTINCT_LISTENERS_PER_SONG_SQL,
    "approx_daily_active_users": sketches.APPROX_DAILY_ACTIVE_USERS_SQL,
    "approx_heavy_hitter_songs": sketches.APPROX_HEAVY_HITTER_SONGS_SQL,
}

ORACLE_SQL: dict[str, str] = {name: render(sql) for name, sql in _RAW.items()}
