"""Test importing YAML configurations. All usernames and passwords are dummy values."""

import pytest

from jobtrail.operators import configs
from jobtrail.plans.configs.jobs import config_import
from jobtrail.sources.stored import StoredTable

pytest.importorskip("yaml")

DOCUMENTS = {
    "full/config.yaml": """
server:
  endpoint: "https://gateway.invalid/api/"
  timeout: 5
  auth: {method: basic, username: ana, password: not-a-real-one}
  ssl: {verify: /etc/trust.pem}
spark:
  queue: etl
  master:
  dynamic_allocation: yes
  executor_instances: 0
  extra_conf:
    spark.yarn.queue: night
    spark.sql.shuffle.partitions: 400
    spark.speculation: true
runner: {reuse_session: false, session_file: .session}
""",
    "team/empty/config.yml": "# nothing yet\n",
    "typo/config.yaml": "spark: {queu: etl}\nnotes: hello\nserver: {auth: {password: ''}}",
    "cut/config.yaml": "server: {auth: {password: not-a-real-one",
    "list/config.yaml": "- a\n- b",
    "words/config.yaml": "spark: {executor_cores: four}",
    "number/config.yaml": "spark: 5",
    "items/config.yaml": "spark: [a]",
    "phrase/config.yaml": "runner: off_please",
    "extras/config.yaml": "spark: {extra_conf: many}",
    "blank/config.yaml": "spark: []\nserver: {endpoint: 'http://g.invalid', auth: {username: ana, password: false}}",
    "quoted/config.yaml": "server: {endpoint: 'http://g.invalid', auth: {username: ana, password: 'false'}}",
    "full/other.yaml": "is: ignored",
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("workspaces")
    output_dir = tmp_path_factory.mktemp("imported")
    for name, text in DOCUMENTS.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(text)
    result = config_import(spark, str(input_dir), output_dir, gateway_section="server")
    return result, StoredTable(spark, output_dir / "unreadable_documents").read()


def collect_by_workspace(df) -> dict:
    return {row.workspace.rpartition("/")[2]: row for row in df.collect()}


def test_parses_yaml_documents_into_configs(imported):
    rows = collect_by_workspace(configs.with_validation_verdict(imported[0]))
    assert {name: (row.verdict, row.has_password) for name, row in rows.items()} == {
        "full": ("valid", True),
        "empty": ("bad_endpoint", None),
        "typo": ("unknown_key", False),
        "blank": ("missing_credentials", False),
        "quoted": ("valid", True),
    }
    full_config = rows["full"]
    assert (
        full_config.master,
        full_config.dynamic_allocation,
        full_config.executor_instances,
        full_config.reuse_session,
    ) == (None, True, 0, False)
    assert full_config.extra_conf == [
        ("spark.yarn.queue", "night"),
        ("spark.sql.shuffle.partitions", "400"),
        ("spark.speculation", "true"),
    ]
    assert (full_config.other_keys, rows["typo"].other_keys) == (
        ["gateway.timeout"],
        ["notes", "spark.queu"],
    )


def test_reports_unreadable_documents_and_never_stores_passwords(imported):
    problems = {
        name: row.problem for name, row in collect_by_workspace(imported[1]).items()
    }
    bad_value_problems = dict.fromkeys(
        ["words", "number", "items", "phrase", "extras"], "bad_value"
    )
    assert problems == {"cut": "malformed", "list": "malformed", **bad_value_problems}
    assert all("not-a-real-one" not in str(df.collect()) for df in imported)
