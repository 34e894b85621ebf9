"""Tables published under lasting names, found and described by another session."""

from __future__ import annotations

from loanmart.plans import catalogue, jobs
from loanmart.plans.inputs import Inputs
from tests.conftest import sample_dir


def test_another_session_finds_and_describes_the_published_tables(spark, data_root):
    folder = sample_dir(data_root, "sf0.001")
    first = sorted(tuple(r) for r in catalogue.published_data_dictionary(spark, folder).collect())
    catalogue.publish_by_name(spark, folder, fail_on_error=False)
    later = spark.newSession()
    again = catalogue.data_dictionary(later, catalogue.STAGING_SCHEMA, catalogue.MART_SCHEMA)
    assert sorted(tuple(r) for r in again.collect()) == first and len(first) == 145
    assert len({r[:2] for r in first}) == 9

    wanted = {name: getattr(jobs, name)(spark, folder) for name in ("stage_mortgages", "stage_signers", "property_dimension")}
    wanted["monthly_activity"] = Inputs(spark, folder).fact
    wanted["calendar_dimension"] = Inputs(spark, folder).calendar()
    for name, df in wanted.items():
        rows = [tuple(r) for r in df.collect()]
        kind, schema = ("view", catalogue.STAGING_SCHEMA) if name.startswith("stage_") else ("table", catalogue.MART_SCHEMA)
        assert sorted(r for r in first if r[1] == name) == sorted(
            (schema, name, field.name, kind, k + 1, field.dataType.simpleString(), len(rows), sum(r[k] is None for r in rows))
            for k, field in enumerate(df.schema.fields)
        )
        assert later.table(f"{schema}.{name}").columns == df.columns
