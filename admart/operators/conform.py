"""Conform platform exports to one schema, stack them and derive row-level KPIs.

A platform is described by a small :class:`PlatformSpec`: its tag, the raw
columns it renames and the shared columns it supplies.  Conforming is one
projection per platform (rename, constant tag, typed NULL padding, fixed
order), so Catalyst folds it into the scan: column pruning and filter
pushdown reach the Parquet reader, and a filter on ``source`` removes the
scans of the other platforms entirely.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admart import functions as M
from admart.schemas import DAILY_COLUMNS, EXPORT_TIME, MART_COLUMNS, STAGING

_STAGING_TYPES = {f.name: f.dataType for f in STAGING.fields}
_SHARED = ["date", "campaign_id", "campaign_name", "ad_group_id", "ad_group_name",
           "impressions", "clicks", "cost", "conversions"]


@dataclass(frozen=True)
class PlatformSpec:
    """How one platform's export maps onto the shared staging schema."""

    tag: str
    table: str
    renames: dict[str, str] = field(default_factory=dict)  # raw name -> shared name
    supplies: tuple[str, ...] = ()  # platform-specific shared columns it delivers

    def source_column(self, shared: str) -> str:
        inverse = {v: k for k, v in self.renames.items()}
        return inverse.get(shared, shared)

    @property
    def provided(self) -> set[str]:
        return set(_SHARED) | set(self.supplies)


FACEBOOK = PlatformSpec(
    tag="facebook",
    table="facebook_ads",
    renames={"ad_set_id": "ad_group_id", "ad_set_name": "ad_group_name", "spend": "cost"},
    supplies=("video_views", "engagement_rate", "reach", "frequency"),
)
GOOGLE = PlatformSpec(
    tag="google",
    table="google_ads",
    supplies=("conversion_value", "quality_score", "search_impression_share"),
)
TIKTOK = PlatformSpec(
    tag="tiktok",
    table="tiktok_ads",
    renames={"adgroup_id": "ad_group_id", "adgroup_name": "ad_group_name"},
    supplies=("video_views", "video_watch_25", "video_watch_50", "video_watch_75",
              "video_watch_100", "likes", "shares", "comments"),
)
SPECS = {s.tag: s for s in (FACEBOOK, GOOGLE, TIKTOK)}


def conform(raw: DataFrame, spec: PlatformSpec, keep_export_time: bool = False) -> DataFrame:
    """Project a raw export onto the 24 staging columns.

    Values are copied unchanged; columns the platform lacks are NULL of the
    shared type; everything else is dropped (``extracted_at`` is kept only
    when asked, as the 25th column).  A required column missing from ``raw``
    raises, rather than being padded.
    """
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name in STAGING.fieldNames():
        dtype = _STAGING_TYPES[name]
        if name == "source":
            cols.append(F.lit(spec.tag).alias("source"))
        elif name in spec.provided:
            src = spec.source_column(name)
            if src not in stored:
                raise ValueError(f"{spec.table}: missing column {src}")
            c = F.col(src) if stored[src] == dtype else F.col(src).cast(dtype.simpleString())
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype.simpleString()).alias(name))
    if keep_export_time:
        cols.append(F.col(EXPORT_TIME))
    return raw.select(*cols)


def stage_facebook(raw: DataFrame, keep_export_time: bool = False) -> DataFrame:
    """Facebook export: ad sets become ad groups and spend becomes cost."""
    return conform(raw, FACEBOOK, keep_export_time)


def stage_google(raw: DataFrame, keep_export_time: bool = False) -> DataFrame:
    """Google export: already named as the shared schema."""
    return conform(raw, GOOGLE, keep_export_time)


def stage_tiktok(raw: DataFrame, keep_export_time: bool = False) -> DataFrame:
    """TikTok export: adgroup columns become ad group columns."""
    return conform(raw, TIKTOK, keep_export_time)


def union_feeds(*staged: DataFrame) -> DataFrame:
    """Stack conformed feeds by column name, keeping every row (bag semantics).

    Feeds whose columns already agree in name and order are stacked directly,
    which is the same result and cheaper to plan than resolving by name.
    """
    if not staged:
        raise ValueError("need at least one feed")
    if all(df.columns == staged[0].columns for df in staged[1:]):
        return reduce(lambda a, b: a.union(b), staged)
    return reduce(lambda a, b: a.unionByName(b), staged)


def stage_all(raw_feeds: dict[str, DataFrame], keep_export_time: bool = False) -> DataFrame:
    """Conform and stack the raw exports keyed by platform tag."""
    return union_feeds(*(conform(df, SPECS[tag], keep_export_time) for tag, df in raw_feeds.items()))


def with_row_metrics(staged: DataFrame) -> DataFrame:
    """Add the mart's row-level KPIs to conformed rows, in the mart's column order.

    Extra columns after the staging ones (such as ``extracted_at``) are kept
    at the end.
    """
    derived = {
        "ctr": M.ctr(),
        "cpc": M.cpc(),
        "cpa": M.cpa(),
        "conversion_rate": M.conversion_rate(),
        "cpm": M.cpm(),
        "roas": M.roas(),
        "engagement_actions": M.engagement_actions(),
    }
    extra = [c for c in staged.columns if c not in STAGING.fieldNames()]
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in MART_COLUMNS]
    return staged.select(*cols, *extra)


def unify(*staged: DataFrame) -> DataFrame:
    """The canonical fact table: stacked feeds with row-level KPIs (31 columns)."""
    return with_row_metrics(union_feeds(*staged))


def daily_report(mart: DataFrame) -> DataFrame:
    """Ad-group daily report: the mart reordered, plus video, funnel and social rates (37 columns)."""
    derived = {
        "video_view_rate": M.video_view_rate(),
        "watch_rate_25": M.watch_rate("video_watch_25"),
        "watch_rate_50": M.watch_rate("video_watch_50"),
        "watch_rate_75": M.watch_rate("video_watch_75"),
        "watch_rate_100": M.watch_rate("video_watch_100"),
        "social_engagement_rate": M.social_engagement_rate(),
    }
    return mart.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in DAILY_COLUMNS])
