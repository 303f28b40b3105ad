"""DataFrame-to-DataFrame steps.  None of them starts a session or runs an action
unless its docstring says so."""
