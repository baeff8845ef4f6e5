"""DataFrame-to-DataFrame operators: generic building blocks and the domain jobs built from them."""
