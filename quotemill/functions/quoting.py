"""Quoting for the few statements that a catalog has to store as SQL text."""


def quote_identifier(name: str) -> str:
    """Quote a string as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote text as a SQL string literal, escaping `${...}` to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
