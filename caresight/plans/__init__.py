"""Reports over the hospital tables, each a function from ``Tables`` to a DataFrame.

The reports are lazy: nothing runs until the caller writes, counts or collects
the result. Each one joins exactly the dimensions its definition names, because
an inner join also filters the facts (unlisted hospitals, unknown diagnosis ids,
NULL keys); sharing one fully joined table would change the answers.
"""
