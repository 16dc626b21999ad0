"""Reports and analyses over observations, moves and trips."""
