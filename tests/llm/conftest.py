import duckdb
import pytest


@pytest.fixture
def same_as_sql(work_dir):
    """Whether a result holds exactly the rows of a DuckDB query over Parquet files registered as views."""

    def compare(found, sql, **tables):
        found.write.parquet(f"{work_dir}/found")
        con = duckdb.connect()
        for name, path in tables.items():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        con.execute(f"CREATE TABLE wanted AS {sql}")
        con.execute(f"CREATE TABLE found AS SELECT {', '.join(found.columns)} FROM '{work_dir}/found/*.parquet'")
        columns = [row[0] for row in con.execute("DESCRIBE wanted").fetchall()]
        assert columns == found.columns
        missing = con.execute("SELECT * FROM wanted EXCEPT ALL SELECT * FROM found").fetchall()
        extra = con.execute("SELECT * FROM found EXCEPT ALL SELECT * FROM wanted").fetchall()
        assert not missing and not extra, (len(missing), len(extra), missing[:3], extra[:3])
        return con.execute("SELECT count(*) FROM found").fetchone()[0]

    return compare
