"""Statistics on the long table. See ``operators.profiles`` for how a sample's levels are defined."""
