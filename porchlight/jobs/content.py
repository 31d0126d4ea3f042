"""Content-based recommendations from user profiles, which also cover cold-start listings with no views."""

from porchlight.jobs.layout import SCORES, TAG_SUGGESTIONS
from porchlight.operators import listings
from porchlight.operators.scoring import get_tag_scores
from porchlight.operators.tag_match import find_top_matching_listings
from porchlight.rules import ON_SALE
from porchlight.sources.store import Store
from porchlight.sources.tables import Tables


def suggest_by_tags(
    profile_store: Store, tables: Tables, target_store: Store, k: int = 10
) -> int:
    """Overwrite the target store's recommendations with the top ``k`` indexed on-sale listings per user and city.

    Returns the number of rows written.
    """
    inventory_df, marketing_df = (
        listings.filter_changed_since(tables[name], None)
        for name in ("inventory", "marketing_inventory")
    )
    on_sale_df = listings.tags(
        inventory_df.filter(f"status = {ON_SALE}"),
        tables["house"],
        tables["community"],
        marketing_df,
    )
    with target_store.transaction() as txn:
        return txn.replace(
            TAG_SUGGESTIONS,
            find_top_matching_listings(
                get_tag_scores(profile_store.read(SCORES)), on_sale_df, k
            ),
        ).count()
