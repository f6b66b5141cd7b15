"""DuckDB SQL that states what each exactly-defined job returns.

The files here are an independent statement of each job's result over the
landed tables (views named ``business_feed``, ``tip_feed``, ``tip_messages``
and ``business_lines``); the tests run them in DuckDB and compare. A file's
first line may name shared definitions it uses (``-- needs: tips, business``);
they are put in front of the file's own ``WITH`` list.
"""

from __future__ import annotations

from importlib import resources

# Shared definitions: the tip table and the business and categories tables.
SHARED = {
    "tips": """tips AS (
  SELECT DISTINCT ON (src_file, src_line)
         user_id, text, business_id, coalesce(likes, 0) AS likes, date,
         type AS type_1, src_file, src_line
  FROM tip_feed WHERE user_id IS NOT NULL AND user_id <> '')""",
    "latest": """latest AS (
  SELECT * FROM business_feed WHERE business_id IS NOT NULL AND business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY src_file DESC, src_line DESC) = 1)""",
    "business": """business AS (
  SELECT business_id, full_address, city, coalesce(review_count, 0) AS review_count, name,
         coalesce(longitude, 0.0) AS longitude, state, coalesce(stars, 0.0) AS stars,
         coalesce(latitude, 0.0) AS latitude, type AS businesstype, src_file, src_line
  FROM latest)""",
    "cats": """cats AS (
  SELECT business_id, coalesce(categories, []::VARCHAR[]) AS cat FROM latest)""",
    "valid_dates": """dated AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(date, '%Y-%m-%d')::DATE END AS day
  FROM tips)""",
}
ORDER = ["tips", "latest", "business", "cats", "valid_dates"]


def text(name: str) -> str:
    """The full SQL for one job, shared definitions included."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    first, _, rest = body.partition("\n")
    if not first.startswith("-- needs:"):
        return body
    needs = {n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()}
    if "business" in needs or "cats" in needs:
        needs.add("latest")
    if "valid_dates" in needs:
        needs.add("tips")
    ctes = [SHARED[n] for n in ORDER if n in needs]
    rest = rest.lstrip()
    if rest[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + rest[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + rest


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
