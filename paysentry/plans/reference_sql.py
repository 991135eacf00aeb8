"""Reference SQL for the jobs whose results SQL can state.

Each ``.sql`` file beside this module computes one job's result over the raw
tables registered as views (``payments``, ``payment_messages``,
``alert_messages``). A file may use the shared inputs below as relations:
``features`` (the labelled feature table), ``decoded`` (the decoded
transaction topic) and ``alerts`` (the decoded alert topic); :func:`query`
prepends their definitions. The test suite runs the result in DuckDB and
compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

#: Shared inputs a reference query may refer to, and the file defining each.
SHARED = {"features": "labelled_features", "decoded": "decoded_transactions", "alerts": "decoded_alerts"}


def load(name: str) -> str:
    """The text of ``<name>.sql`` from this package, without comment lines."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def query(name: str, uses: tuple[str, ...] = ()) -> str:
    """A self-contained query: ``<name>.sql`` with the shared inputs it uses
    defined in front of it as common table expressions."""
    body = load(name)
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{load(SHARED[u])}\n)" for u in uses)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
