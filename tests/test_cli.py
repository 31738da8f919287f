"""End-to-end CLI tests, from ingesting two CSV files to querying the results with SQL."""

import json

import pytest

from vendaval.cli import main


@pytest.fixture
def command(spark, capsys):
    def run(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args], spark) == status
        return capsys.readouterr().out

    return run


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "businesses.csv").write_text(
        "Business_Id,nome,categoria,setor\nB1,a,PADARIA,x\n"
    )
    sales_csv = 'transaction_id,business_id,data_venda,valor\nT1,B1,5/1/2024,"R$ 7,50"\nT1,B1,,-1\n'
    (tmp_path / "transactions.csv").write_text(sales_csv)
    return tmp_path


def test_pipeline_stages_run_individually(command, delivery):
    workspace_args = (delivery / "work", "--format", "csv")
    assert "2 transactions" in command(
        "extract", *workspace_args, "--csv-dir", delivery, "--no-save"
    )
    assert not workspace_args[0].exists()
    command("extract", *workspace_args, "--csv-dir", delivery)
    assert "'transactions': 1" in command("transform", *workspace_args)
    assert "Loaded 1 sales" in command("load", *workspace_args, "--reset")
    assert "Unicidade" in command("quality", *workspace_args)
    assert "Unicidade" in command("quality", *workspace_args, "--saved")
    assert "Quarantined: {}" in command("repair", *workspace_args)
    assert "fato_sem_negocio" in command("audit", *workspace_args)
    command("export", *workspace_args, "--to", delivery / "export")
    assert len(list((delivery / "export").glob("*.csv"))) == 4


def test_full_pipeline_output_is_queryable_with_sql(command, delivery):
    assert "Loaded 1 sales" in command("run", delivery / "work", "--csv-dir", delivery)
    assert "Loaded 1 sales" in command("resume", delivery / "work")
    statement = "SELECT nome_mes || ' ' || receita FROM vw_receita_mensal"
    assert "Janeiro 7.5" in command("sql", delivery / "work", statement)
    large_output = command(
        "sql", delivery / "work", "SELECT repeat('x', 300) AS text FROM range(500)"
    )
    assert large_output.split() == ["text"] + ["x" * 300] * 500
    assert "checks_total\n1\t7.5\t1\t15\t16\n" in command(
        "dashboard", delivery / "work"
    )


def test_profile_and_check_accept_arbitrary_files(command, delivery):
    sales_path = delivery / "transactions.csv"
    rules_path = delivery / "rules.json"
    assert "Células sem valor: 1" in command("profile", sales_path, "--amounts")
    parent_config = {
        "parent": str(delivery / "businesses.csv"),
        "parent_column": "Business_Id",
    }
    foreign_key_rule = {"rule": "referencia", "column": "business_id", **parent_config}
    rules_path.write_text(json.dumps([foreign_key_rule]))
    assert command("check", sales_path, rules_path).startswith("PASS")
    rules_path.write_text(
        json.dumps(
            [foreign_key_rule, {"rule": "unicidade", "column": "transaction_id"}]
        )
    )
    assert "FAIL" in command("check", sales_path, rules_path, status=1)
