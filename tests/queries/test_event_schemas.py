from collections import Counter, defaultdict
from decimal import Decimal

from eventweir.queries import event_schemas
from tests.model import loads, schemas, values
from tests.rows import assert_rows_equal, collect_rows


def test_infer_event_schemas(spark, tables):
    expected = [
        (m.seq, path, *field)
        for m in loads.filter_storable_events(tables.kafka())
        for path, field in m.fields.items()
    ]
    assert_rows_equal(event_schemas.infer_event_schemas(spark, tables.path), expected)


def test_unstorable_events(spark, tables):
    expected = [
        (m.seq, m.table, *error)
        for m in loads.filter_events(tables.kafka())
        if (error := schemas.infer_schema(m.event)[1])
    ]
    assert_rows_equal(event_schemas.unstorable_events(spark, tables.path), expected)


def test_profile_array_fields(spark, tables):
    arrays_by_field = defaultdict(list)
    for m in loads.filter_storable_events(loads.filter_typed_events(tables.kafka())):
        for node_path, _, value in values.nodes(m.event):
            if isinstance(value, list):
                path = values.field_path(node_path)
                arrays_by_field[m.table, path, m.fields[path][0]].append((m.seq, value))
    expected = []
    for field, arrays in arrays_by_field.items():
        n_events = len({seq for seq, _ in arrays})
        lengths = [len(array) for _, array in arrays]
        children = {
            name
            for _, array in arrays
            for item in array
            if isinstance(item, dict)
            for name in item
        }
        expected.append(
            (
                *field,
                n_events,
                len(arrays),
                sum(lengths),
                max(lengths),
                sorted(children),
            )
        )
    assert_rows_equal(event_schemas.profile_array_fields(spark, tables.path), expected)


def test_check_conformance(spark, tables):
    catalog = tables.catalog()
    expected = [
        (m.seq, m.table, *catalog.check(m.table, m.event))
        for m in loads.filter_typed_events(tables.kafka())
    ]
    assert_rows_equal(event_schemas.check_conformance(spark, tables.path), expected)


def test_evolve_table_schemas(spark, tables):
    _, catalog = tables.ingested()
    assert_rows_equal(
        event_schemas.evolve_table_schemas(spark, tables.path), catalog.rows()
    )


def test_infer_table_schemas(spark, tables):
    messages = tables.pubsub()
    catalog = loads.ingest(messages, [], scope=())
    accepted = [m for m in messages if m.added is not None]
    non_null_counts = Counter(
        (m.table, path)
        for m in accepted
        for path in m.fields | schemas.PROCESSING_TIME_FIELD
    )
    totals = Counter(m.table for m in accepted)
    expected = [
        (*row, non_null_counts[row[:2]], non_null_counts[row[:2]] / totals[row[0]])
        for row in catalog.rows()
    ]
    assert_rows_equal(event_schemas.infer_table_schemas(spark, tables.path), expected)


def find_matching_column(path, columns):
    case_insensitive_matches = [
        column for column in columns if column.lower() == path.lower()
    ]
    return path if path in columns else min(case_insensitive_matches, default=None)


def test_schema_conflicts(spark, tables):
    messages, catalog = tables.ingested()
    conflicts = defaultdict(list)
    for m in loads.filter_storable_events(
        [m for m in messages if m.outcome == "clash"]
    ):
        columns = catalog.tables.get(m.table, {})
        for path, field in m.fields.items():
            column_path = find_matching_column(path, columns)
            if column_path and (
                column_path != path or not schemas.fits(field, columns[path])
            ):
                conflicts[
                    m.table, path, *field, column_path, *columns[column_path]
                ].append(m.seq)
    expected = [(*conflict, len(ids), min(ids)) for conflict, ids in conflicts.items()]
    assert_rows_equal(event_schemas.schema_conflicts(spark, tables.path), expected)


def test_reports_majority_type_mismatches(spark, tables):
    messages, catalog = tables.ingested()
    compatible_counts = Counter()
    mismatch_counts = defaultdict(Counter)
    for m in loads.filter_storable_events(loads.filter_typed_events(messages)):
        columns = catalog.tables.get(m.table, {})
        for path, field in m.fields.items():
            column_path = find_matching_column(path, columns)
            if column_path == path and schemas.fits(field, columns[path]):
                compatible_counts[m.table, column_path] += 1
            elif column_path:
                mismatch_counts[m.table, column_path][path, *field] += 1
    expected = []
    for (table, column_path), variants in mismatch_counts.items():
        n_mismatched, field = max((n, field) for field, n in variants.items())
        if n_mismatched > compatible_counts[table, column_path]:
            expected.append(
                (
                    table,
                    *field,
                    column_path,
                    *catalog.tables[table][column_path],
                    n_mismatched,
                    compatible_counts[table, column_path],
                )
            )
    assert_rows_equal(event_schemas.outvoted_columns(spark, tables.path), expected)


def test_map_like_records(spark, tables):
    child_paths = defaultdict(list)
    for m in loads.filter_storable_events(loads.filter_typed_events(tables.kafka())):
        for parent, paths in loads.groups(
            m.fields, lambda path: path.rpartition(".")[0]
        ):
            if parent:
                child_paths[m.table, parent].append(paths)
    expected = []
    for record, events in child_paths.items():
        n_keys = len(set().union(*events))
        keys_per_event = sum(map(len, events)) / len(events)
        expected.append(
            (*record, len(events), n_keys, keys_per_event, n_keys >= 3 * keys_per_event)
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(
        event_schemas.map_like_records(spark, tables.path, sparseness=3), expected
    )


def test_schema_drift(spark, tables):
    columns = {
        row[:2]: row[2:4]
        for row in tables.catalog().rows()
        if row[1] != "ProcessingTime"
    }
    observed = defaultdict(list)
    for m in loads.filter_storable_events(loads.filter_typed_events(tables.kafka())):
        for path, field in m.fields.items():
            observed[m.table, path].append((field, m.event_time))
    expected = []
    for key in {*columns, *observed}:
        fields, times = [field for field, _ in observed[key]], [
            time for _, time in observed[key]
        ]
        n_mismatched = sum(
            key in columns and not schemas.fits(field, columns[key]) for field in fields
        )
        status = (
            "new"
            if key not in columns
            else "unused" if not fields else "misfit" if n_mismatched else "known"
        )
        time_range = min(times, default=None), max(times, default=None)
        expected.append(
            (
                *key,
                status,
                len(fields),
                n_mismatched,
                sorted({field[0] for field in fields}),
                *time_range,
            )
        )
    assert_rows_equal(event_schemas.schema_drift(spark, tables.path), expected)


def test_altered_values(spark, tables):
    def classify_coercion(value, column_type):
        if (
            column_type == "NUMERIC"
            and isinstance(value, float)
            and Decimal(repr(value)).as_tuple().exponent < -9
        ):
            return "rounded"
        if (
            column_type == "DATE"
            and isinstance(value, str)
            and str(values.to_date(value) or value) != value
        ):
            return "day_clamped"
        return (
            "stored_as_text"
            if column_type == "STRING" and not isinstance(value, str)
            else None
        )

    column_types = {row[:2]: row[2] for row in tables.catalog().rows()}
    coerced_ids = defaultdict(list)
    for m in loads.filter_typed_events(tables.kafka()):
        for leaf_path, value in values.get_leaf_values(m.event):
            column = m.table, values.field_path(leaf_path)
            if coercion := classify_coercion(value, column_types.get(column)):
                coerced_ids[*column, coercion].append(m.seq)
    expected = [(*key, len(ids), min(ids)) for key, ids in coerced_ids.items()]
    assert_rows_equal(event_schemas.altered_values(spark, tables.path), expected)


def test_distinct_event_shapes(spark, tables):
    expected = []
    for table, messages in loads.groups(
        loads.filter_storable_events(loads.filter_typed_events(tables.kafka())),
        lambda m: m.table,
    ):
        schema_groups = [
            group
            for _, group in loads.groups(
                messages, lambda m: frozenset(m.fields.items())
            )
        ]
        for rank, group in enumerate(
            sorted(schema_groups, key=lambda group: (-len(group), group[0].seq)), 1
        ):
            expected.append(
                (group[0].seq, table, len(group), len(group[0].fields), rank)
            )
    assert_rows_equal(event_schemas.distinct_event_shapes(spark, tables.path), expected)


def test_approx_field_cardinality(spark, tables):
    values_by_field = defaultdict(list)
    for m in loads.filter_typed_events(tables.kafka()):
        for path, value in values.get_leaf_values(m.event):
            json_type = values.get_json_type(value)
            values_by_field[m.table, values.field_path(path)].append(
                (json_type, float(Decimal(value)) if json_type == "number" else value)
            )

    rows = collect_rows(event_schemas.approx_field_cardinality(spark, tables.path))
    assert {row[:2]: row[2] for row in rows} == {
        field: len(field_values) for field, field_values in values_by_field.items()
    }
    for table, path, n_values, estimate in rows:
        exact = len(set(values_by_field[table, path]))
        assert 1 <= estimate <= n_values and abs(estimate - exact) <= max(
            2, 0.1 * exact
        )
