"""Named jobs over a landing root.

Each function takes a session and the folder holding the landed tables
(``<root>/<table>.parquet``, or ``<root>/<table>.json`` as JSON lines) and
returns a DataFrame.  Jobs that write
(snapshot CSV files, published tables, per-run tables) write under a fresh
folder inside the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope import schemas
from channelscope.operators import asof as ao
from channelscope.operators import channels as ch
from channelscope.operators import cleaning as cl
from channelscope.operators import content as co
from channelscope.operators import forecast as fc
from channelscope.operators import history as hi
from channelscope.operators import insights as ins
from channelscope.operators import responses as rs
from channelscope.operators import star as st
from channelscope.operators import trends as tr
from channelscope.functions import tags_text_to_array
from channelscope.operators.features import enrich_column_map, item_feature
from channelscope.operators.playlists import INTERVAL_LIMITS, NO_LIMITS
from channelscope.operators.playlists import playlist_cap as cap_entries
from channelscope.plans import enrich as en
from channelscope.plans import normalize as nz
from channelscope.plans import reconcile as rc
from channelscope.plans.incremental import ChangeLog
from channelscope.session import checkpoint_root, configure, work_dir
from channelscope.sources.clustered import file_ranges, write_clustered
from channelscope.sources.landed import LandedTables
from channelscope.sources.published import TableStore, write_per_run
from channelscope.sources.snapshot_csv import read_snapshot_csv, write_snapshot_csv
from channelscope.streaming.history import SnapshotHistory
from channelscope.streaming.milestones import MilestoneTable, snapshot_stream
from channelscope.streaming.refresh import ManifestRefresh, manifest_stream
from channelscope.streaming.surges import SurgeAlerts


def _landed(spark: SparkSession, root: str) -> LandedTables:
    configure(spark)
    # Each landed table may be Parquet or JSON lines; both use the fixed schemas.
    return LandedTables(spark, root, fmt="auto")


def _clean_newest(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_latest_run(_landed(spark, root).snapshots)


def _typed_newest(spark: SparkSession, root: str) -> DataFrame:
    # For distinct projections of the clean rows, which need no whole-row dedup.
    return cl.typed_latest_run(_landed(spark, root).snapshots)


# ------------------------------------------------------------- extraction


def channel_stats_extract(spark: SparkSession, root: str) -> DataFrame:
    """Landed channel responses flattened: one row per distinct (run, channel item)."""
    return rs.channel_stats(_landed(spark, root).channels)


def playlist_items_extract(spark: SparkSession, root: str) -> DataFrame:
    """Uploads-playlist entries with page number and position."""
    return rs.playlist_entries(_landed(spark, root).playlists)


def video_details_extract(spark: SparkSession, root: str) -> DataFrame:
    """Video items flattened to the id plus twelve raw fields."""
    return rs.video_details(rs.video_items(_landed(spark, root).videos))


def comments_extract(spark: SparkSession, root: str) -> DataFrame:
    """One row per fetched comment thread with all its top-level texts."""
    return rs.comment_threads(_landed(spark, root).comments)


def comments_first_n(spark: SparkSession, root: str) -> DataFrame:
    """Comment threads cut to their first ten texts."""
    return rs.comment_threads(_landed(spark, root).comments, INTERVAL_LIMITS.comments_per_video)


def comment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Comments, blank comments and mean text length of every fetched thread."""
    return rs.comment_activity(rs.comment_threads(_landed(spark, root).comments))


def failed_response_filter(spark: SparkSession, root: str) -> DataFrame:
    """Comment fetches whose counted response failed (null items)."""
    return rs.failed_comment_fetches(_landed(spark, root).comments)


def batch_union(spark: SparkSession, root: str) -> DataFrame:
    """Every landed video item occurrence of every run, replays kept."""
    return rs.video_batches(_landed(spark, root).videos)


# ---------------------------------------------------------------- channels


def channel_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """Landed channels restricted to the tracked allowlist."""
    landed = _landed(spark, root)
    return ch.channel_allowlist(landed.channels, landed.tracked)


def first_playlist_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """One uploads playlist per channel display name and run."""
    landed = _landed(spark, root)
    return ch.first_playlist_per_channel(landed.channels, landed.tracked)


def duplicate_channel_names(spark: SparkSession, root: str) -> DataFrame:
    """Display names shared by several tracked channel ids in a run."""
    landed = _landed(spark, root)
    return ch.duplicate_channel_names(landed.channels, landed.tracked)


def missing_tracked_channels(spark: SparkSession, root: str) -> DataFrame:
    """Tracked channels that a run's channel responses did not return."""
    landed = _landed(spark, root)
    return ch.missing_tracked_channels(landed.channels, landed.tracked)


def channel_stats_table(spark: SparkSession, root: str) -> DataFrame:
    """Write per-run statistics of tracked channels (one folder per run) and read them back."""
    landed = _landed(spark, root)
    out = work_dir(spark, "channel_stats")
    stats = ch.tracked_channel_stats(landed.channels, landed.tracked)
    write_per_run(stats, out)
    return spark.read.parquet(out).select(*stats.columns)


# --------------------------------------------------------------- playlists


def playlist_cap(spark: SparkSession, root: str) -> DataFrame:
    """Playlist entries kept by the five-entry / five-page limits."""
    return cap_entries(rs.playlist_entries(_landed(spark, root).playlists), INTERVAL_LIMITS)


def comment_video_cap(spark: SparkSession, root: str) -> DataFrame:
    """The four videos per chosen playlist whose comments are fetched."""
    return en.comment_slots(_landed(spark, root), limits=INTERVAL_LIMITS)


def channel_video_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Channel -> playlist -> capped ids -> video details."""
    return en.channel_video_lookup(_landed(spark, root), limits=INTERVAL_LIMITS)


def video_comments_table(spark: SparkSession, root: str) -> DataFrame:
    """Write per-run comments of the slotted videos (one folder per run) and read them back."""
    landed = _landed(spark, root)
    out = work_dir(spark, "video_comments")
    comments = en.video_comments(landed, limits=INTERVAL_LIMITS)
    write_per_run(comments, out)
    return spark.read.parquet(out).select(*comments.columns)


def channel_fetch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run and channel: video rows and videos with comments, plus a run total."""
    return en.channel_fetch_counts(_landed(spark, root), limits=INTERVAL_LIMITS)


# ---------------------------------------------------------------- features


def _feature(spark: SparkSession, root: str, name: str) -> DataFrame:
    return item_feature(rs.video_items(_landed(spark, root).videos), name)


def numeric_coerce(spark: SparkSession, root: str) -> DataFrame:
    """The four landed video counters as whole numbers."""
    items = rs.video_items(_landed(spark, root).videos)
    enriched = items.select("run_id", F.col("item.id").alias("video_id"), "item")
    cols = enrich_column_map(F.col("item"))
    return enriched.select(
        "run_id", "video_id", *[cols[c].alias(c) for c in ("viewCount", "likeCount", "favouriteCount", "commentCount")]
    )


def published_at_parse(spark: SparkSession, root: str) -> DataFrame:
    """Publish time of every landed video as a UTC instant."""
    return _feature(spark, root, "publishedAt")


def publish_day_name(spark: SparkSession, root: str) -> DataFrame:
    """Full English weekday of each video's publish time."""
    return _feature(spark, root, "publishDayName")


def duration_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Video length in seconds from its ISO 8601 duration."""
    return _feature(spark, root, "durationSecs")


def tags_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of tags per video."""
    return _feature(spark, root, "tagsCount")


def like_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Likes per 1,000 views."""
    return _feature(spark, root, "likeRatio")


def comment_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Comments per 1,000 views."""
    return _feature(spark, root, "commentRatio")


def title_length(spark: SparkSession, root: str) -> DataFrame:
    """Title length in code points."""
    return _feature(spark, root, "titleLength")


def tags_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Tag lists as compact JSON array text."""
    return _feature(spark, root, "tags")


# ---------------------------------------------------------------- snapshot


def latest_run_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows of the newest run."""
    return cl.latest_run(_landed(spark, root).snapshots)


def clean_videos(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row typed, imputed and deduplicated, per run."""
    return cl.clean_videos(_landed(spark, root).snapshots).select(*cl.CLEAN_TABLE_COLUMNS)


def column_drop(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows without favouriteCount and duration."""
    return cl.drop_cells(_landed(spark, root).snapshots)


def null_impute(spark: SparkSession, root: str) -> DataFrame:
    """Imputed likes, comments, ratios, description and tags of every snapshot row."""
    return cl.imputed_cells(_landed(spark, root).snapshots)


def snapshot_timestamp_parse(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's offset-bearing publish time as an instant."""
    snapshots = _landed(spark, root).snapshots
    return snapshots.select("run_id", "video_id", cl.typed_cells()["publishedAt"].alias("publishedAt"))


def tags_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's tag list text read back into a list."""
    snapshots = _landed(spark, root).snapshots
    return snapshots.select("run_id", "video_id", tags_text_to_array("tags").alias("tags"))


def row_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per run: snapshot rows before and after whole-row deduplication."""
    return cl.dedup_counts(_landed(spark, root).snapshots)


def snapshot_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run and typed column: null cells and cells that fail their type."""
    return cl.cell_audit(_landed(spark, root).snapshots)


def csv_snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Write each run's snapshot as CSV (one folder per run) and read the cells back as text."""
    snapshots = _landed(spark, root).snapshots
    out = work_dir(spark, "snapshot_csv")
    write_snapshot_csv(snapshots.select("run_id", *schemas.SNAPSHOT_CELLS), out)
    return read_snapshot_csv(spark, out)


def csv_snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    """Read snapshot CSV files with the fixed schema and type their cells."""
    snapshots = _landed(spark, root).snapshots
    out = work_dir(spark, "snapshot_csv")
    write_snapshot_csv(snapshots.select("run_id", *schemas.SNAPSHOT_CELLS), out)
    cells = read_snapshot_csv(spark, out).select(
        "run_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in schemas.SNAPSHOT_CELLS]
    )
    typed = cl.typed_cells()
    typed.pop("publishedAt")  # publish time stays text here
    return cells.select("run_id", *[typed.get(c, F.col(c)).alias(c) for c in schemas.SNAPSHOT_CELLS])


# -------------------------------------------------------------------- star


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Dense keys of the newest run's channel titles."""
    return st.channel_dim(_typed_newest(spark, root))


def definition_dim(spark: SparkSession, root: str) -> DataFrame:
    """Definition dimension of the newest run."""
    return st.definition_dim(_typed_newest(spark, root))


def caption_dim(spark: SparkSession, root: str) -> DataFrame:
    """Caption dimension of the newest run."""
    return st.caption_dim(_typed_newest(spark, root))


def definition_key_join(spark: SparkSession, root: str) -> DataFrame:
    """Info rows of the newest run with definition keys attached."""
    return st.definition_key_join(_typed_newest(spark, root))


def caption_key_join(spark: SparkSession, root: str) -> DataFrame:
    """Info rows of the newest run with caption keys attached."""
    return st.caption_key_join(_typed_newest(spark, root))


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return st.star_tables(_typed_newest(spark, root))


def info_table(spark: SparkSession, root: str) -> DataFrame:
    """The info table of the newest run."""
    return _star(spark, root)["info"]


def description_table(spark: SparkSession, root: str) -> DataFrame:
    """The description table of the newest run."""
    return st.description_table(_typed_newest(spark, root))


def count_table(spark: SparkSession, root: str) -> DataFrame:
    """The count table of the newest run."""
    return st.count_table(_typed_newest(spark, root))


def publish_info_table(spark: SparkSession, root: str) -> DataFrame:
    """The publish table of the newest run."""
    return st.publish_info_table(_typed_newest(spark, root))


def star_rejoin(spark: SparkSession, root: str) -> DataFrame:
    """The six star tables of the newest run joined back into one wide table."""
    return st.star_rejoin(_star(spark, root))


def schema_conform(spark: SparkSession, root: str) -> DataFrame:
    """Declared names, positions and types of the six published tables, as built."""
    # The tables of no rows have the same columns as those of all.
    rows = st.star_schema_rows(st.star_tables(cl.typed_snapshot(_landed(spark, root).snapshots.limit(0))))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def normalize_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Clean the newest snapshot run, publish its six star tables as one version, report their sizes.

    The snapshot columns bind by position to the fixed 21-column layout.
    """
    landed = _landed(spark, root)
    snapshots = landed.read_by_position("video_snapshots")
    run = cl.newest_run_id(snapshots)
    rows = cl.typed_snapshot(cl.for_run(snapshots, run))
    store_root = work_dir(spark, "published")
    nz.publish_clean_rows(spark, rows, store_root, run_id=run)
    return TableStore(spark, store_root).current_counts().select("table_name", "n_rows", "n_columns")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of the six star tables of every snapshot run."""
    return nz.star_counts_per_run(cl.typed_snapshot(_landed(spark, root).snapshots))


def table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite the six tables of the second-newest run with the newest run's; read back sizes."""
    landed = _landed(spark, root)
    return nz.overwrite_with_newest(spark, landed.snapshots, work_dir(spark, "tables"))


# ---------------------------------------------------------------- analyses


def channel_avg_views(spark: SparkSession, root: str) -> DataFrame:
    """Channels of the newest run with their mean views."""
    return ins.channel_avg_views(_clean_newest(spark, root))


def top_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Three most viewed videos per channel in the newest run."""
    return ins.top_videos_per_channel(_typed_newest(spark, root))


def least_engaging_per_channel(spark: SparkSession, root: str) -> DataFrame:
    """Three least engaging videos per channel in the newest run."""
    return ins.least_engaging_per_channel(_typed_newest(spark, root))


def avg_views_by_day_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean views by publish weekday and UTC hour in the newest run."""
    return ins.avg_views_by_day_hour(_clean_newest(spark, root))


def avg_views_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Mean views by publish weekday in the newest run."""
    return ins.avg_views_by_weekday(_clean_newest(spark, root))


def avg_views_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean views by UTC publish hour in the newest run."""
    return ins.avg_views_by_hour(_clean_newest(spark, root))


def favorite_upload_day(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's most frequent upload weekday(s) in the newest run."""
    return ins.favorite_upload_day(_clean_newest(spark, root))


def channel_view_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of views per channel in the newest run."""
    return ins.channel_view_quantiles(_clean_newest(spark, root))


def distinct_videos_per_channel_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct videos per channel over the whole snapshot history."""
    return ins.distinct_videos_per_channel(_landed(spark, root).snapshots)


def video_view_growth(spark: SparkSession, root: str) -> DataFrame:
    """Views gained by each video between consecutive runs of the snapshot history."""
    return hi.video_view_growth(_landed(spark, root).snapshots)


def channel_subscriber_growth(spark: SparkSession, root: str) -> DataFrame:
    """Run-over-run change of every tracked channel's subscribers, views and video count."""
    landed = _landed(spark, root)
    stats = ch.tracked_channel_stats(landed.channels, landed.tracked)
    return hi.channel_subscriber_growth(stats, landed.channels)


def engagement_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Mean views and engagement by definition, caption and duration band in the newest run."""
    return ins.engagement_by_format(_clean_newest(spark, root))


def upload_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Posting cadence per channel in the newest run: uploads and mean and longest gaps in days."""
    return ins.upload_gaps(_typed_newest(spark, root))


def tag_performance(spark: SparkSession, root: str) -> DataFrame:
    """Mean views and engagement per normalised tag in the newest run."""
    return ins.tag_performance(_clean_newest(spark, root))


def video_metadata_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each video's channel name, title, description and tags, and when each was current."""
    return hi.video_metadata_history(_landed(spark, root).snapshots)


def peak_viewing_times(spark: SparkSession, root: str) -> DataFrame:
    """Views gained per UTC weekday and hour over the snapshot history."""
    return hi.peak_viewing_times(_landed(spark, root).snapshots)


def breakout_videos(spark: SparkSession, root: str) -> DataFrame:
    """Views of each video in the newest run against its channel's uploads from around the same time."""
    snapshots = _landed(spark, root).snapshots
    return co.breakout_videos(cl.typed_latest_run(snapshots), co.latest_capture(snapshots))


def engagement_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes of a video go with more views and engagement within a channel, in the newest run."""
    snapshots = _landed(spark, root).snapshots
    return co.engagement_drivers(cl.clean_latest_run(snapshots), co.latest_capture(snapshots))


def content_types(spark: SparkSession, root: str) -> DataFrame:
    """Groups of videos about the same things in the newest run, with their views and engagement."""
    return co.content_types(_clean_newest(spark, root))


def time_to_milestone(spark: SparkSession, root: str) -> DataFrame:
    """Share of videos with 1,000 to a million views by age, counting those that have fewer."""
    return tr.time_to_milestone(_landed(spark, root).snapshots)


def trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags whose share of newly gained views rose most from run to run."""
    return tr.trending_tags(_landed(spark, root).snapshots)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What was known of every video at the start of each week of the snapshot history."""
    snapshots = _landed(spark, root).snapshots
    return ao.snapshot_as_of(snapshots, ao.week_starts(snapshots))


def view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each video's views 30 days ahead, and what would have been forecast for the newest run."""
    return fc.view_forecast(_landed(spark, root).snapshots)


def view_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """How far that forecast was from the newest run, beside keeping the last count."""
    return fc.forecast_errors(view_forecast(spark, root))


def monthly_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Videos published and views gained per channel and calendar month."""
    return tr.monthly_channel_report(_landed(spark, root).snapshots)


def best_upload_hours(spark: SparkSession, root: str) -> DataFrame:
    """Expected engagement of each channel's uploads per weekday and hour, in the newest run."""
    return tr.best_upload_hours(_clean_newest(spark, root))


def upload_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of uploads in quick succession, and their share of the channel's views, in the newest run."""
    return tr.upload_bursts(_typed_newest(spark, root))


def tag_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Tags that stand together more often than by chance in the newest run."""
    return tr.tag_combinations(_typed_newest(spark, root))


# ------------------------------------------------------------- composed jobs


def snapshot_history_append(spark: SparkSession, root: str) -> DataFrame:
    """Stream the run manifests, adding every landed run to the snapshot history; return the history."""
    landed = _landed(spark, root)
    history = SnapshotHistory(landed, work_dir(spark, "snapshot_history"), landed.snapshots, INTERVAL_LIMITS)
    history.follow(manifest_stream(spark, landed.stream_path("run_manifests"), fmt=landed.format_of("run_manifests")))
    return history.read()


def clustered_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot history so that readers skip files by channel and by time; report what each file holds."""
    out, columns = work_dir(spark, "clustered_snapshots"), ["channelTitle", "captured_at"]
    write_clustered(_landed(spark, root).snapshots, out, columns)
    return file_ranges(spark, out, columns)



def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the six tables from run to run by their changed rows; report how many changed in each run."""
    log = ChangeLog(spark, work_dir(spark, "incremental"))
    log.apply(_landed(spark, root).snapshots)
    return log.commits().select("run_id", "table_name", "n_removed", "n_added", "n_kept")


def view_surge_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot rows, reporting when a video gains views faster than ever before."""
    landed = _landed(spark, root)
    alerts = SurgeAlerts(spark, work_dir(spark, "surge_alerts"))
    alerts.follow(snapshot_stream(spark, landed.stream_path("video_snapshots"), landed.format_of("video_snapshots")))
    return alerts.read()


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each landed run lacks: playlist pages, and details of listed videos."""
    return rc.landing_reconciliation(_landed(spark, root))


def snapshot_csv_publish(spark: SparkSession, csv_path: str) -> DataFrame:
    """Publish the six star tables of a plain snapshot CSV; return them joined into one wide table."""
    configure(spark)
    return st.star_rejoin(nz.publish_snapshot_csv(spark, csv_path, work_dir(spark, "published")))


def streaming_view_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Stream the snapshot rows, keeping when each video first had 1,000, 10,000 and more views."""
    landed = _landed(spark, root)
    base = work_dir(spark, "view_milestones")
    table = MilestoneTable(spark, f"{base}/table")
    stream = snapshot_stream(spark, landed.stream_path("video_snapshots"), landed.format_of("video_snapshots"))
    table.follow(stream, f"{base}/stream_checkpoint")
    return table.read()


def enrich_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every run's enriched snapshot, also written as snapshot CSV (one folder per run).

    The snapshot is materialised once in the shared checkpoint folder; the
    CSV and the returned rows both read it, so the landed responses are
    scanned once.
    """
    checkpoint_root(spark)
    snapshot = en.enrich_snapshot(_landed(spark, root), limits=INTERVAL_LIMITS).checkpoint(eager=True)
    write_snapshot_csv(snapshot, work_dir(spark, "snapshot_csv"))
    return snapshot


def enrich_snapshot_uncapped(spark: SparkSession, root: str) -> DataFrame:
    """The enriched snapshot from every landed entry of the chosen playlists."""
    return en.enrich_snapshot(_landed(spark, root), limits=NO_LIMITS)


def _newest_manifest_run(manifests: DataFrame):
    return manifests.select(F.max(F.struct("captured_at", "run_id")).alias("m")).first().m


def batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the newest landed run, write and re-read its snapshot CSV, publish its six tables."""
    landed = _landed(spark, root)
    newest = _newest_manifest_run(landed.manifests)
    base = work_dir(spark, "batch_refresh")
    refresh = ManifestRefresh(spark, landed, f"{base}/published", f"{base}/snapshot_csv", limits=INTERVAL_LIMITS)
    if newest is not None:
        groups = landed.manifests.where(F.col("run_id") == newest.run_id).select("path").distinct()
        refresh.rebuild(newest.run_id, newest.captured_at, groups)
        return refresh.store.current_counts().select("run_id", "table_name", "n_rows")
    return spark.createDataFrame([], "run_id string, table_name string, n_rows bigint")


def _stream_refresh(spark: SparkSession, root: str, purpose: str, build=None) -> ManifestRefresh:
    landed = _landed(spark, root)
    base = work_dir(spark, purpose)
    kwargs = {"build": build} if build is not None else {}
    refresh = ManifestRefresh(spark, landed, f"{base}/published", f"{base}/snapshot_csv", limits=INTERVAL_LIMITS, **kwargs)
    stream = manifest_stream(spark, landed.stream_path("run_manifests"))
    refresh.run(stream, f"{base}/stream_checkpoint")
    return refresh


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stream the run manifests, rebuilding the six tables for the newest run; report the published version."""
    refresh = _stream_refresh(spark, root, "snapshot_refresh")
    if refresh.store.current() is None:
        return spark.createDataFrame([], "run_id string, table_name string, n_rows bigint")
    return refresh.store.current_counts().select("run_id", "table_name", "n_rows")


def streaming_channel_avg_views(spark: SparkSession, root: str) -> DataFrame:
    """Stream the run manifests, keeping the channel average-views table of the newest run published."""
    refresh = _stream_refresh(
        spark, root, "streaming_channel_avg_views", build=lambda rows: {"channel_avg_views": ins.channel_avg_views(rows.distinct())}
    )
    if refresh.store.current() is None:
        return spark.createDataFrame([], "channelTitle string, n_videos bigint, avg_views double")
    return refresh.store.read("channel_avg_views")
