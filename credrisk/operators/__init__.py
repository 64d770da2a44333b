"""DataFrame -> DataFrame operators of the loan-default studies."""
