"""Registry of named queries, collected from the public functions of this package's modules."""

from inspect import isfunction

from tallyloom.plans import (
    books,
    chat,
    exports,
    groceries,
    pairs,
    people,
    post_models,
    posts,
    reviews,
    routes,
    sales,
)

QUERY_MODULES = (
    posts,
    exports,
    pairs,
    chat,
    people,
    routes,
    groceries,
    books,
    post_models,
    reviews,
    sales,
)

QUERIES = tuple(
    member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
)
