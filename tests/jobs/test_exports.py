import csv
import json

from tests import awkward
from tests.compare import to_local_path, collect_row_counts
from tests.samples import fact
from tiffin.jobs import exports
from tiffin.plans.settlement import SALES_TABLES, Sales, daily_report
from tiffin.tables import COURIERS, DELIVERIES, RESTAURANT_STATEMENTS, STAGED_DELIVERIES


def list_part_files(directories: list[str]):
    return [
        path
        for directory in directories
        for path in to_local_path(directory).glob("part-*")
    ]


def test_delivery_reexport_overwrites_monthly_json_partitions(stocked_warehouse):
    warehouse = stocked_warehouse()
    exports.export_deliveries(warehouse)
    lines = [
        (path.parent.name, line)
        for path in list_part_files(exports.export_deliveries(warehouse))
        for line in path.read_bytes().splitlines()
    ]
    assert len(lines) == len(awkward.DELIVERIES)
    for partition, line in lines:
        assert partition == f"month={json.loads(line)['delivery_ts'][:7]}-01"
    assert any("🏠".encode() in line for _, line in lines)


def test_edge_case_names_round_trip_through_csv(warehouse, frame):
    names = [
        "",
        " ",
        '""',
        "\r",
        "a\r\nb",
        "#",
        "\\",
        'end\\"',
        "null",
        "\\N",
        "\t,",
        "\0",
    ]
    warehouse.write(
        COURIERS, frame(COURIERS, [(n, str(n), name) for n, name in enumerate(names)])
    )
    warehouse.write(
        DELIVERIES, frame(DELIVERIES, [fact(n, n) for n in range(len(names))])
    )
    exports.export_courier_statements(warehouse)
    statements = (
        exports.read_courier_statements(warehouse).orderBy("courier_id").collect()
    )
    assert [row.courier_name for row in statements] == names


def test_stdlib_csv_reader_reads_courier_names_unchanged(stocked_warehouse):
    names_by_id = {}
    for path in list_part_files(exports.export_courier_statements(stocked_warehouse())):
        with path.open(newline="") as csv_file:
            for row in csv.DictReader(csv_file):
                assert (
                    f"year={row['settlement_year']}/month={row['settlement_month']}"
                    in str(path)
                )
                names_by_id[int(row["courier_id"])] = row["courier_name"]
    assert names_by_id == {
        courier_id: name for courier_id, key, name in awkward.COURIERS if key != "idle"
    }


def test_statement_reexport_overwrites_only_affected_month(warehouse, inputs):
    report_df = daily_report(Sales(*map(inputs.read, SALES_TABLES)))
    initial_paths = exports.export_restaurant_statements(warehouse, report_df)
    expected_rows = collect_row_counts(warehouse.read(RESTAURANT_STATEMENTS))
    march_df = report_df.filter("month(settlement_date) = 3")
    updated_paths = exports.export_restaurant_statements(warehouse, march_df)
    assert [
        to_local_path(path).name for path in set(updated_paths) - set(initial_paths)
    ] == ["month=3"]
    assert collect_row_counts(warehouse.read(RESTAURANT_STATEMENTS)) == expected_rows
