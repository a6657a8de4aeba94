"""Feed profiling job. Run it when onboarding a new source or after a source changes."""

from functools import partial

from pyspark.sql import DataFrame

from jobmart.feed import profile
from jobmart.session import run_in_parallel
from jobmart.sources.scratch import checkpoint
from jobmart.sources.store import Store

FIELDS_REPORT = "fields"


def profile_feed(pages: DataFrame, store: Store) -> DataFrame:
    """Profile the feed in one pass, write the JSON reports and return the field report."""
    field_counts, sample_record = run_in_parallel(
        store.spark,
        lambda: checkpoint(profile.tally_fields(pages)),
        lambda: profile.find_first_record(pages),
    )
    reports = {
        FIELDS_REPORT: profile.build_field_profile(field_counts, sample_record).orderBy(
            "field"
        ),
        "records": profile.count_records(field_counts),
        "missing_values": profile.missing_values(field_counts),
        "provider_example": profile.pretty_print_field(sample_record),
        "categories": profile.categories(
            profile.category_values_from_counts(field_counts)
        ),
    }
    with store.commit() as draft:
        writes = (
            partial(draft.replace, name, df, "json") for name, df in reports.items()
        )
        run_in_parallel(store.spark, *writes)
    return store.read(FIELDS_REPORT)
