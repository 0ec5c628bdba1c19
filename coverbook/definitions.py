"""Reference implementations of the queries in DuckDB SQL, for verifying the Spark jobs on small datasets.

Each package stores its definitions in ``sql/<name>.sql``. They favour clarity and correctness over performance, and
may select from the raw tables and from each other. No Spark job uses them.
"""

import re
from importlib.resources import files

# Macros shared by the definitions. They use function call syntax and are expanded by text substitution.
_SQL_MACROS = {
    "total": "coalesce(sum({0}), 0)::DECIMAL(28, 2)",
    "utc_day": "make_timestamp(epoch_us({0}))::DATE",
    "twelfth": "(sign({0}) * (((abs({0})::DECIMAL(28, 2) * 100)::BIGINT + 6) // 12) * 0.01)::DECIMAL(18, 2)",
    "rounded_ratio": (
        "(((({0} * 10000000)::HUGEINT // nullif({1} * 100, 0)::HUGEINT + 5) // 10)::BIGINT * 0.0001)::DECIMAL(18, 4)"
    ),
    "claim_issue": (
        "coalesce(if(paid_amount IS NULL, 'missing_paid_amount', NULL),"
        " if(paid_amount < 0, 'negative_paid_amount', NULL),"
        " if({0}, NULL, 'unknown_policy_id'),"
        " if(loss_date < {1}, 'loss_before_issue', NULL))"
    ),
}


def load_definitions() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by name."""
    sql_dirs = [
        package / "sql"
        for package in files("coverbook").iterdir()
        if (package / "sql").is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for path in sql_dirs
        for file in path.iterdir()
    }


def expand_sql(sql: str) -> str:
    """Build one statement over the raw tables by prepending referenced definitions as CTEs and expanding macros."""
    definitions, dependencies = load_definitions(), {}

    def collect_dependencies(query: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if source in definitions and source not in dependencies:
                collect_dependencies(definitions[source])
                dependencies[source] = definitions[source]

    collect_dependencies(sql)
    if dependencies:
        ctes = ",\n".join(
            f"{name} AS (\n{query})" for name, query in dependencies.items()
        )
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
    macro_pattern = rf"\b({'|'.join(_SQL_MACROS)})\(([^()]*)\)"
    return re.sub(
        macro_pattern,
        lambda match: _SQL_MACROS[match[1]].format(*match[2].split(", ")),
        sql,
    )
