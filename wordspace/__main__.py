from wordspace.cli import main

main()
