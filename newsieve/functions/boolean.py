"""Column expressions that parse Boolean queries and evaluate them against a set of terms."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    concat,
    forall,
    greatest,
    least,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from newsieve.functions.text import Analyzer

_PRECEDENCE = {"OR": 1, "AND": 2, "NOT": 3}
_TOKEN_PATTERN = re.compile(r"[()]|[^\s()]+")
_PARSE_RESULT_TYPE = pa.struct({"steps": pa.list_(pa.string()), "problem": pa.string()})


def to_postfix(expression: str) -> list[str]:
    """Convert an infix expression to postfix tokens (shunting-yard algorithm). Raises ValueError on a syntax error.

    The operators, in decreasing precedence, are uppercase ``NOT``, ``AND`` and ``OR``. Parentheses nest to any depth.
    """
    output, stack, expects_operand = [], [], True
    for match in _TOKEN_PATTERN.finditer(expression):
        token = match[0]
        location = f"{match[0]!r} at character {match.start() + 1}"
        if expects_operand == (token in ("AND", "OR", ")")):
            raise ValueError(
                f"expected {'a word' if expects_operand else 'AND or OR'} but found {location}"
            )
        if token in ("(", "NOT"):
            stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                stack
                and stack[-1] != "("
                and _PRECEDENCE[stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(stack.pop())
            if token != ")":
                stack.append(token)
            elif not (stack and stack.pop()):
                raise ValueError(f"nothing opens the {location}")
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in stack:
        raise ValueError(
            f"expected {'a word' if expects_operand else 'a closing bracket'} at the end"
        )
    return output + stack[::-1]


def parse_expression(expression: Column | str) -> Column:
    """Parse an expression into ``struct<steps, problem>``: the :func:`to_postfix` tokens or the error message."""

    def parse(text: str | None) -> dict[str, list[str] | str]:
        try:
            return {"steps": to_postfix(text or "")}
        except ValueError as error:
            return {"problem": str(error)}

    @arrow_udf("struct<steps: array<string>, problem: string>")
    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(parse, texts.to_pylist())), _PARSE_RESULT_TYPE)

    return parse_batch(make_valid_utf8(expression))


def compile_postfix(steps: Column | str, analyzer: Analyzer) -> Column:
    """Compile postfix tokens to ``array<struct<operator, terms>>``. Words have no operator; operators have no terms."""

    def compile_step(step: Column) -> Column:
        is_operator = step.isin(*_PRECEDENCE)
        terms = analyzer.terms(when(~is_operator, step))
        return struct(when(is_operator, step).alias("operator"), terms.alias("terms"))

    return transform(steps, compile_step)


def evaluate_postfix(
    program: Column | str, has_term: Callable[[Column], Column]
) -> Column:
    """Evaluate a compiled postfix program against a document, using ``has_term`` to test each term; never null.

    A word is true if the document contains all its terms. A word with no terms, such as a stop word, is ignored
    together with its operator. An expression containing only such words is false.
    """

    def apply_step(stack: Column, step: Column) -> Column:
        def pop_and_push(arity: int, value: Column) -> Column:
            return concat(array(value), F.slice(stack, arity + 1, size(stack)))

        operator, terms = step["operator"], step["terms"]
        # Unlike AND and OR, least and greatest skip nulls, which here represent words with no terms.
        return (
            when(operator == "AND", pop_and_push(2, least(stack[0], stack[1])))
            .when(operator == "OR", pop_and_push(2, greatest(stack[0], stack[1])))
            .when(operator == "NOT", pop_and_push(1, ~stack[0]))
            .otherwise(pop_and_push(0, when(size(terms) > 0, forall(terms, has_term))))
        )

    return aggregate(program, array().cast("array<boolean>"), apply_step)[0].eqNullSafe(
        True
    )
