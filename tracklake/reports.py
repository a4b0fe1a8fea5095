"""The reports that the command line runs by name. Each takes a session and a source folder."""

from tracklake.analytics import (
    baskets,
    charts,
    history,
    listeners,
    monitoring,
    networks,
    quality,
    quantiles,
    shifts,
    similar_listeners,
    sketches,
    sound,
    sound_alikes,
)
from tracklake.learning import (
    communities,
    dropout,
    missing_features,
    popularity,
    recommendations,
    styles,
)
from tracklake.operators import (
    feature_csv,
    features,
    lists,
    pending,
    profiles,
    responses,
    stage_state,
)
from tracklake.plans import dimensions, ingest, models

REPORTS = {
    report.__name__: report
    for report in (
        models.snapshot_profile,
        dimensions.enriched_snapshot_profile,
        models.feature_version_history,
        profiles.listener_snapshot_profile,
        profiles.weekly_profile,
        shifts.profile_change_drivers,
        profiles.rolling_listener_profile,
        profiles.profile_anomalies,
        profiles.snapshot_profile_as_of,
        features.left_join_features,
        lists.top_n_per_snapshot,
        pending.pending_tracks,
        pending.tracks_missed_by_mark,
        responses.flatten_list_items,
        responses.artist_credits,
        responses.ingest_run_report,
        ingest.response_rejects,
        feature_csv.csv_validation_report,
        feature_csv.csv_name_match,
        feature_csv.csv_feature_disagreement,
        feature_csv.features_with_csv_fallback,
        stage_state.stage_load_reconciliation,
        stage_state.stage_duplicate_files,
        quality.source_quality_checks,
        quality.feature_coverage,
        quality.missed_snapshot_gaps,
        quality.source_freshness,
        quality.feature_id_mismatches,
        monitoring.api_health_daily,
        monitoring.payload_schema_drift,
        monitoring.list_refetch_plan,
        charts.daily_track_chart,
        charts.weekly_artist_chart,
        charts.trending_tracks,
        history.rank_movements,
        history.list_turnover,
        history.track_streaks,
        history.track_retention,
        history.popularity_history,
        listeners.listener_taste_summary,
        listeners.time_range_overlap,
        sound.key_mode_mix,
        sound.feature_correlations,
        sketches.approx_artist_reach,
        quantiles.approx_feature_quantiles,
        sketches.approx_heavy_tracks,
        baskets.tracks_listed_together,
        baskets.frequent_track_sets,
        similar_listeners.approx_similar_listeners,
        sound_alikes.approx_sound_alike_tracks,
        networks.recording_identity_groups,
        networks.recording_shared_features,
        networks.artist_collaboration_rank,
        communities.taste_communities,
        styles.sound_clusters,
        popularity.popularity_regression,
        missing_features.missing_feature_estimates,
        recommendations.track_recommendations,
        dropout.list_dropout_prediction,
    )
}
