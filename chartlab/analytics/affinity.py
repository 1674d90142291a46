"""Chart similarity and video co-occurrence reports."""

from fractions import Fraction

from pyspark.sql import DataFrame

from chartlab.checkpoints import checkpoint
from chartlab.operators.similarity import find_similar_baskets, top_cooccurring_items


def find_overlapping_charts(
    playlists: DataFrame, threshold: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Return chart pairs whose video sets have a Jaccard similarity of at least `threshold`."""
    return find_similar_baskets(
        _get_basket_items(playlists, "chart_id"), threshold
    ).selectExpr(
        "basket_a AS chart_a",
        "basket_b AS chart_b",
        "n_shared",
        "n_union",
        "n_shared / n_union AS similarity",
    )


def find_co_charting_videos(playlists: DataFrame, top_n: int = 5) -> DataFrame:
    """For each video, return the `top_n` others most often on the same chart on the same day."""
    basket_items = _get_basket_items(playlists, "struct(chart_id, date(polled_at))")
    return top_cooccurring_items(basket_items, top_n).selectExpr(
        "item AS video_id",
        "companion_no",
        "companion AS companion_id",
        "n_baskets AS n_chart_days",
    )


def _get_basket_items(playlists: DataFrame, basket_expr: str) -> DataFrame:
    basket_items = playlists.selectExpr(
        f"{basket_expr} AS basket", "explode(items.snippet.resourceId.videoId) AS item"
    )
    return checkpoint(basket_items.where("item IS NOT NULL").distinct())
